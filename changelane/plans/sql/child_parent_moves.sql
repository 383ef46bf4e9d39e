-- Child-row updates whose parent key changes between the before and after images (DuckDB).
WITH e AS (
    SELECT seq, t, json_extract(j, '$.before') AS b, json_extract(j, '$.after') AS a, kr.prefix, kr.key_column
    FROM ({keyed_events}) x JOIN key_rules kr ON kr.table_name = x.t AND kr.role = 'child'
    WHERE ok AND op = 'u' AND has_after AND has_before
)
SELECT seq, table_name, old_key, new_key FROM (
    SELECT seq, t AS table_name,
           prefix || coalesce(json_extract_string(b, '$."' || key_column || '"'), 'null') AS old_key,
           prefix || coalesce(json_extract_string(a, '$."' || key_column || '"'), 'null') AS new_key
    FROM e
) WHERE old_key <> new_key
