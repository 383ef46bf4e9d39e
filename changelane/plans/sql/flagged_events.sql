-- Events that are unreadable, lack a source object or lack a row image (DuckDB).
SELECT seq, key, unreadable, no_source, no_image FROM (
    SELECT seq, key, NOT ok AS unreadable, ok AND s IS NULL AS no_source,
           ok AND NOT coalesce(has_after, false) AND NOT coalesce(has_before, false) AS no_image
    FROM ({keyed_events})
) WHERE unreadable OR no_source OR no_image
