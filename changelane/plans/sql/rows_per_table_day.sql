-- Rows per archive folder: source table (else __none__) and UTC day of source.ts_ms (else __none__) (DuckDB).
SELECT CASE WHEN coalesce(t, '') <> '' THEN t ELSE '__none__' END AS table_part,
       CASE WHEN json_type(s, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
            THEN strftime(make_timestamp(CAST(sts AS BIGINT) * 1000), '%Y-%m-%d') ELSE '__none__' END AS date_part,
       count(*) AS rows
FROM ({keyed_events}) GROUP BY 1, 2
