-- Daily landed events and anomaly counts (DuckDB; landing day in UTC).
WITH p AS (
    SELECT day, j AS value, j IS NOT NULL AS ok
    FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day,
                 CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
                      THEN value END AS j
          FROM change_log)
)
SELECT day, count(*) AS events,
       count(*) FILTER (WHERE NOT ok) AS unreadable,
       count(*) FILTER (WHERE ok AND coalesce(json_type(value, '$.source'), '') <> 'OBJECT') AS no_source,
       count(*) FILTER (WHERE ok AND coalesce(json_type(value, '$.after'), '') <> 'OBJECT'
                              AND coalesce(json_type(value, '$.before'), '') <> 'OBJECT') AS no_image
FROM p GROUP BY 1
