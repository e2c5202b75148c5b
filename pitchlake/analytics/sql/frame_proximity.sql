-- uses: actor_distances
SELECT match_id, event_id, actor_x, actor_y, count(yards) AS opponents, min(yards) AS nearest_opponent,
       count(*) FILTER (yards <= 5) AS opponents_within_5
FROM actor_distances
GROUP BY ALL
