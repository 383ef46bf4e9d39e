-- Key, source table and UTF-8 payload size of every event (DuckDB).
SELECT seq, key, t AS table_name, strlen(coalesce(value, 'null')) AS bytes FROM ({keyed_events})
