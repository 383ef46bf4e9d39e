"""DataFrame -> DataFrame operators over change events."""
