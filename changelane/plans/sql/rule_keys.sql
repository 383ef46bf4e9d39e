-- Events keyed by a table rule: seq, source table and key (DuckDB).
SELECT seq, t AS table_name, key FROM ({keyed_events}) WHERE key_kind = 'rule'
