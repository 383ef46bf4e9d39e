-- Keys whose positioned events landed out of log order, with adjacent inversions (DuckDB).
WITH d AS (
    SELECT DISTINCT key, seq, fno, posv, rowv FROM ({keyed_events}) WHERE positioned
), l AS (
    SELECT key, fno, posv, rowv,
           lag(fno) OVER w AS pf, lag(posv) OVER w AS pp, lag(rowv) OVER w AS pr
    FROM d WINDOW w AS (PARTITION BY key ORDER BY seq)
)
SELECT key, count(*) AS positioned,
       count(*) FILTER (WHERE pf IS NOT NULL AND (pf, pp, pr) > (fno, posv, rowv)) AS inversions
FROM l GROUP BY key HAVING count(*) FILTER (WHERE pf IS NOT NULL AND (pf, pp, pr) > (fno, posv, rowv)) > 0
