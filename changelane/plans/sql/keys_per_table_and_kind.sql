-- Events and distinct keys per source table and key kind (DuckDB).
SELECT t AS table_name, key_kind, count(*) AS events, count(DISTINCT key) AS distinct_keys
FROM ({keyed_events}) GROUP BY 1, 2
