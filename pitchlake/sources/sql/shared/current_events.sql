-- Each event as its last correction has it, or else as it was first delivered.
-- uses: distinct_events, last_corrections
SELECT match_id, id, "index", "type".name AS kind, player, team, location, under_pressure, duration,
       pass.outcome.name AS pass_outcome, pass.recipient.id AS recipient_id, shot.outcome.name AS shot_outcome,
       received_at, correction_id
FROM last_corrections
UNION ALL
SELECT match_id, id, "index", kind, player, team, location, under_pressure, duration,
       pass.outcome.name, pass.recipient.id, shot.outcome.name, received_at, NULL
FROM distinct_events ANTI JOIN last_corrections USING (match_id, id)
