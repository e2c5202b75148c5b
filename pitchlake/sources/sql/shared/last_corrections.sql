-- The correction in force for each corrected event.
SELECT * REPLACE (match_id::VARCHAR AS match_id)
FROM event_corrections
QUALIFY row_number() OVER (PARTITION BY match_id, id ORDER BY received_at DESC, correction_id DESC) = 1
