"""Column-level building blocks: event parsing, positions, hashing, value normalisation."""
