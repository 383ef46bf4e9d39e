-- Events whose db.table fully matches an allow-list pattern in database crm, plus nameless events (DuckDB).
SELECT seq, landed_at, value FROM ({keyed_events})
WHERE NOT ok OR s IS NULL OR t IS NULL OR t = ''
   OR (db = 'crm' AND (regexp_full_match(db || '.' || t, 'crm.crm_qw_.*')
                       OR regexp_full_match(db || '.' || t, 'crm.(crm_student|crm_follow)')))
