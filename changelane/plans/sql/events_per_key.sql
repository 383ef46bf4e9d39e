-- Events per business key (DuckDB).
SELECT key, count(*) AS events FROM ({keyed_events}) GROUP BY key
