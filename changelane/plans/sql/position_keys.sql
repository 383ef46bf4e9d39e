-- Image-less events keyed by log position (DuckDB).
SELECT seq, key FROM ({keyed_events}) WHERE key_kind = 'position'
