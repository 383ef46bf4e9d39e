-- Every landed event parsed, with its business key and key kind (DuckDB).
-- j is the value when it is a JSON object, else NULL; s and img are the source block and row image.
WITH p AS (
    SELECT seq, landed_at, value,
           CASE WHEN coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT', false)
                THEN value END AS j
    FROM change_log
), q AS (
    SELECT *, j IS NOT NULL AS ok,
           CASE WHEN json_type(j, '$.source') = 'OBJECT' THEN json_extract(j, '$.source') END AS s,
           CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after')
                WHEN json_type(j, '$.before') = 'OBJECT' THEN json_extract(j, '$.before') END AS img,
           json_type(j, '$.after') = 'OBJECT' AS has_after,
           json_type(j, '$.before') = 'OBJECT' AS has_before,
           json_extract_string(j, '$.ts_ms') AS ts,
           json_extract_string(j, '$.op') AS op,
           substr(sha256(coalesce(value, 'null')), 1, 16) AS fp
    FROM p
), r AS (
    SELECT q.*,
           json_extract_string(s, '$.db') AS db,
           json_extract_string(s, '$.table') AS t,
           json_extract_string(s, '$.file') AS file,
           json_extract_string(s, '$.pos') AS pos,
           json_extract_string(s, '$.row') AS "row",
           json_extract_string(s, '$.ts_ms') AS sts,
           coalesce(json_type(s, '$.pos') IN ('UBIGINT', 'BIGINT'), false) AS pos_int,
           coalesce(json_type(s, '$.row') IN ('UBIGINT', 'BIGINT'), false) AS row_int
    FROM q
), k AS (
    SELECT r.*, kr.prefix, kr.key_column, kr.role,
           CASE WHEN ts IS NOT NULL AND regexp_full_match(ts, '-?[0-9]+') AND CAST(ts AS HUGEINT) <> 0 THEN CAST(ts AS HUGEINT)
                WHEN sts IS NOT NULL AND regexp_full_match(sts, '-?[0-9]+') AND CAST(sts AS HUGEINT) <> 0 THEN CAST(sts AS HUGEINT)
                ELSE 0 END AS tsv,
           CASE WHEN regexp_matches(coalesce(file, ''), '\.[0-9]+$') AND pos_int
                THEN CAST(regexp_extract(file, '\.([0-9]+)$', 1) AS BIGINT) END AS fno,
           CASE WHEN pos_int THEN CAST(pos AS BIGINT) END AS posv,
           CASE WHEN row_int THEN CAST("row" AS BIGINT) ELSE 0 END AS rowv,
           (coalesce(file, '') <> '' AND pos_int AND row_int) AS full_pos
    FROM r LEFT JOIN key_rules kr ON kr.table_name = r.t AND r.img IS NOT NULL
)
SELECT k.*,
       fno IS NOT NULL AS positioned,
       CASE WHEN NOT ok THEN 'error-' || fp
            WHEN img IS NOT NULL AND prefix IS NOT NULL
                THEN prefix || coalesce(json_extract_string(img, '$."' || key_column || '"'), 'null')
            WHEN img IS NOT NULL
                THEN coalesce(nullif(t, ''), 'unknown_table') || '_' || coalesce(json_extract_string(img, '$.id'), 'null')
            WHEN ts IS NOT NULL AND NOT regexp_full_match(ts, '-?[0-9]+') THEN 'error-' || fp
            WHEN (file IS NOT NULL AND file <> '') OR pos IS NOT NULL OR "row" IS NOT NULL OR tsv <> 0
                THEN 'unknown-' || CAST(tsv AS VARCHAR) || '-' || coalesce(file, 'null') || '-' || coalesce(pos, 'null')
                     || '-' || coalesce("row", 'null') || '-' || coalesce(op, 'null')
            ELSE 'unknown-' || fp END AS key,
       CASE WHEN NOT ok THEN 'error'
            WHEN img IS NOT NULL AND prefix IS NOT NULL THEN 'rule'
            WHEN img IS NOT NULL THEN 'default'
            WHEN ts IS NOT NULL AND NOT regexp_full_match(ts, '-?[0-9]+') THEN 'error'
            WHEN (file IS NOT NULL AND file <> '') OR pos IS NOT NULL OR "row" IS NOT NULL OR tsv <> 0 THEN 'position'
            ELSE 'content' END AS key_kind
FROM k
