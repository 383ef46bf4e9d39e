-- Batch collector over the landed log: allow-list (nameless pass), keys, first copy per full position (DuckDB).
WITH e AS (
    SELECT * FROM ({keyed_events})
    WHERE NOT ok OR s IS NULL OR t IS NULL OR t = '' OR (db || '.' || t) IN (SELECT entry FROM capture_list)
)
SELECT seq, key, key_kind, value FROM e WHERE NOT full_pos
UNION ALL
SELECT seq, key, key_kind, value FROM (
    SELECT *, row_number() OVER (PARTITION BY db, t, file, pos, "row", op ORDER BY seq) AS rn FROM e WHERE full_pos
) WHERE rn = 1
