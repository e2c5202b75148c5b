-- The distance from each frame's actor to each opponent; one row without a distance if there is none.
-- uses: visible_players
SELECT a.match_id, a.event_id, a.x AS actor_x, a.y AS actor_y, sqrt((o.x - a.x) ^ 2 + (o.y - a.y) ^ 2) AS yards
FROM (SELECT * FROM visible_players WHERE actor QUALIFY slot = min(slot) OVER (PARTITION BY match_id, event_id)) AS a
LEFT JOIN (SELECT * FROM visible_players WHERE NOT teammate) AS o
    ON o.match_id = a.match_id AND o.event_id = a.event_id AND o.slot != a.slot
