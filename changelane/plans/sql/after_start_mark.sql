-- Events positioned after file 21, pos 0, row 0, plus every event without a position (DuckDB).
SELECT seq, landed_at, value FROM ({keyed_events})
WHERE NOT positioned OR (fno, posv, rowv) > (21, 0, 0)
