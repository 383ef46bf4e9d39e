-- Business key and key kind of every landed event (DuckDB).
SELECT seq, key, key_kind, value FROM ({keyed_events})
