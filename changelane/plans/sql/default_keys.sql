-- Events with an image but no rule for their table: seq, source table and key (DuckDB).
SELECT seq, t AS table_name, key FROM ({keyed_events}) WHERE key_kind = 'default'
