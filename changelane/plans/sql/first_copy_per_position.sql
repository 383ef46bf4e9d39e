-- Replay removal: one row, the smallest seq, per full position and op; the rest pass (DuckDB).
WITH e AS ({keyed_events})
SELECT seq, key, value FROM e WHERE NOT full_pos
UNION ALL
SELECT seq, key, value FROM (
    SELECT seq, key, value, row_number() OVER (PARTITION BY db, t, file, pos, "row", op ORDER BY seq) AS rn
    FROM e WHERE full_pos
) WHERE rn = 1
