-- Member names seen in each table's row images, with first and last binlog time (DuckDB).
WITH e AS (
    SELECT t, CASE WHEN regexp_full_match(coalesce(sts, ''), '-?[0-9]+') THEN CAST(sts AS BIGINT) END AS sts_v,
           list_distinct(list_concat(
               CASE WHEN has_after THEN json_keys(json_extract(j, '$.after')) ELSE [] END,
               CASE WHEN has_before THEN json_keys(json_extract(j, '$.before')) ELSE [] END)) AS names
    FROM ({keyed_events}) WHERE ok AND t IS NOT NULL
)
SELECT t AS table_name, name AS column_name, count(*) AS events, min(sts_v) AS first_ms, max(sts_v) AS last_ms
FROM (SELECT t, sts_v, unnest(names) AS name FROM e) GROUP BY 1, 2
