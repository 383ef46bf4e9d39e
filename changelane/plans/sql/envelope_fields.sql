-- Envelope fields of each landed event; the table comes only from source.table (DuckDB).
SELECT seq, ok AS is_event,
       CASE WHEN ok THEN op END AS op,
       CASE WHEN ok THEN ts END AS ts_ms,
       CASE WHEN ok THEN s IS NOT NULL END AS has_source,
       db AS source_db, t AS source_table, file AS source_file,
       CASE WHEN pos_int THEN CAST(pos AS BIGINT) END AS source_pos,
       CASE WHEN row_int THEN CAST("row" AS INTEGER) END AS source_row,
       CASE WHEN ok THEN coalesce(has_after, false) END AS has_after,
       CASE WHEN ok THEN coalesce(has_before, false) END AS has_before
FROM ({keyed_events})
