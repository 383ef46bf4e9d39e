-- Rows that landed after a greater position of their database, with the number of distinct
-- greater positions already landed (DuckDB; a direct join, for checking small tables).
WITH e AS ({keyed_events}),
r AS (SELECT seq, db, file, fno, posv AS pos, rowv AS "row", landed_at FROM e WHERE positioned),
d AS (SELECT db, fno, pos, "row", min(seq) AS fs FROM r GROUP BY db, fno, pos, "row"),
q AS (SELECT DISTINCT db, seq, fno, pos, "row" FROM r),
c AS (
    SELECT q.db, q.seq, count(*) AS behind
    FROM q JOIN d ON q.db IS NOT DISTINCT FROM d.db AND d.fs < q.seq AND (d.fno, d.pos, d."row") > (q.fno, q.pos, q."row")
    GROUP BY q.db, q.seq
)
SELECT r.seq, r.db, r.file, r.pos, CAST(r."row" AS INTEGER) AS "row", r.landed_at, c.behind
FROM r JOIN c ON r.seq = c.seq AND r.db IS NOT DISTINCT FROM c.db
