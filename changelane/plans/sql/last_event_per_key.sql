-- Last event of each key in log order, with the key's event count (DuckDB).
WITH e AS ({keyed_events}), o AS (
    SELECT key, seq, value, count(*) OVER (PARTITION BY key) AS events,
           row_number() OVER (PARTITION BY key ORDER BY positioned DESC, coalesce(fno, 0) DESC,
                              coalesce(posv, 0) DESC, CASE WHEN positioned THEN rowv ELSE 0 END DESC, seq DESC) AS rn
    FROM e
)
SELECT key, events, seq, value FROM o WHERE rn = 1
