-- Readable events by source database, table and operation, as written (DuckDB).
WITH p AS (
    SELECT j AS value FROM (
        SELECT CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
                    THEN value END AS j
        FROM change_log)
    WHERE j IS NOT NULL
)
SELECT CASE WHEN json_type(value, '$.source') = 'OBJECT' THEN json_extract_string(value, '$.source.db') END AS db,
       CASE WHEN json_type(value, '$.source') = 'OBJECT' THEN json_extract_string(value, '$.source.table') END AS table_name,
       json_extract_string(value, '$.op') AS op,
       count(*) AS events
FROM p GROUP BY 1, 2, 3
