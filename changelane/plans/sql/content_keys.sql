-- Image-less, position-less events keyed by payload fingerprint (DuckDB).
SELECT seq, key FROM ({keyed_events}) WHERE key_kind = 'content'
