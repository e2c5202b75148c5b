-- The delivery in force for each lineup that was delivered again.
SELECT *
FROM lineup_corrections
QUALIFY row_number() OVER (PARTITION BY match_id, team_id ORDER BY received_at DESC, correction_id DESC) = 1
