-- Capture lag per source table and landing hour: events, max and sum of lag in ms (DuckDB).
SELECT t AS table_name, date_trunc('hour', timezone('UTC', landed_at)) AS hour, count(*) AS events,
       max(epoch_ms(landed_at) - CAST(sts AS BIGINT)) AS max_lag_ms,
       sum(epoch_ms(landed_at) - CAST(sts AS BIGINT)) AS sum_lag_ms
FROM ({keyed_events})
WHERE ok AND t IS NOT NULL AND json_type(s, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
GROUP BY 1, 2
