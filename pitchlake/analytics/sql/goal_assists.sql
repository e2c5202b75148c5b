-- uses: distinct_events
SELECT a.match_id, a.id AS event_id, a.team.id AS team_id, a.team.name AS team_name, a.player.id AS passer_id,
       g.id AS goal_event_id, g.player.id AS scorer_id, g.shot.xg AS goal_xg
FROM (SELECT * FROM distinct_events WHERE kind = 'Pass' AND pass.goal_assist AND pass.outcome.name IS NULL) AS a
LEFT JOIN (SELECT * FROM distinct_events WHERE kind = 'Shot' AND shot.outcome.name = 'Goal') AS g
    ON g.match_id = a.match_id AND g.possession = a.possession AND g.team.id = a.team.id
    AND (g."index", g.id) > (a."index", a.id)
QUALIFY row_number() OVER (PARTITION BY a.match_id, a.id ORDER BY g."index", g.id) = 1
