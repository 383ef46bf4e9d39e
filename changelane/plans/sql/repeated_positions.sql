-- Full positions that landed more than once, with copy counts and seq range (DuckDB).
SELECT db, t AS table_name, file, CAST(pos AS BIGINT) AS pos, CAST("row" AS INTEGER) AS "row", op,
       count(*) AS copies, count(DISTINCT value) AS distinct_values, min(seq) AS first_seq, max(seq) AS last_seq
FROM ({keyed_events}) WHERE ok AND full_pos
GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) > 1
