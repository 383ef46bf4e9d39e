-- Events of allow-listed db.table entries, plus every event without a table name (DuckDB).
SELECT seq, landed_at, value FROM ({keyed_events})
WHERE NOT ok OR s IS NULL OR t IS NULL OR t = '' OR (db || '.' || t) IN (SELECT entry FROM capture_list)
