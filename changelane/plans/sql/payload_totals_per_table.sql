-- Events, payload bytes and largest payload per source table (DuckDB).
WITH p AS (
    SELECT value, CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
                       THEN value END AS j
    FROM change_log
)
SELECT CASE WHEN json_type(j, '$.source') = 'OBJECT' THEN json_extract_string(j, '$.source.table') END AS table_name,
       count(*) AS events,
       sum(strlen(coalesce(value, 'null'))) AS bytes,
       max(strlen(coalesce(value, 'null'))) AS max_bytes
FROM p GROUP BY 1
