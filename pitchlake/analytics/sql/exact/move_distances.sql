-- All the lengths, in order, whose quantiles approx_move_distance_quantiles estimates.
-- uses: distinct_events
SELECT team.id AS team_id, kind AS event_type, list(distance ORDER BY distance) AS distances
FROM distinct_events
WHERE kind IN ('Pass', 'Carry') AND team.id IS NOT NULL AND distance IS NOT NULL
GROUP BY ALL
