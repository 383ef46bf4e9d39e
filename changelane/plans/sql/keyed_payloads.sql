-- Every event's seq, business key and unchanged value (DuckDB).
SELECT seq, key, value FROM ({keyed_events})
