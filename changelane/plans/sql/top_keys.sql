-- The twenty keys with the most events and their share of all events (DuckDB).
WITH c AS (SELECT key, count(*) AS events FROM ({keyed_events}) GROUP BY key),
     tot AS (SELECT count(*) AS n FROM change_log)
SELECT CAST(row_number() OVER (ORDER BY events DESC, key) AS INTEGER) AS rank, key, events, events / tot.n AS share
FROM c, tot ORDER BY events DESC, key LIMIT 20
