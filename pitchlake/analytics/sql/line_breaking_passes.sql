-- uses: distinct_events, visible_players
SELECT match_id, event_id, team.id AS team_id, player.id AS player_id, count(d.x) AS defenders_seen,
       count(*) FILTER (e.x < d.x AND d.x < end_x) AS bypassed, max(d.x) AS last_line_x,
       (e.x < max(d.x) AND max(d.x) < end_x) IS TRUE AS breaks_last_line
FROM (SELECT *, id AS event_id FROM distinct_events) AS e
JOIN distinct_frames USING (match_id, event_id)
LEFT JOIN (SELECT * FROM visible_players WHERE NOT (teammate OR keeper OR actor)) AS d USING (match_id, event_id)
WHERE kind = 'Pass' AND pass.outcome.name IS NULL AND distance IS NOT NULL AND end_x > e.x
GROUP BY match_id, event_id, team.id, player.id, e.x, end_x
