-- Completed passes with a known team, passer and recipient.
-- uses: distinct_events
SELECT match_id, team.id AS team_id, player.id AS passer_id, pass.recipient.id AS recipient_id, x, y
FROM distinct_events
WHERE kind = 'Pass' AND pass.outcome.name IS NULL
  AND team_id IS NOT NULL AND passer_id IS NOT NULL AND recipient_id IS NOT NULL
