"""Reading change logs, typed change tables and configuration tables."""
