-- uses: distinct_events
WITH owners AS (
    SELECT match_id, possession, first(possession_team.id ORDER BY "index", id) AS team_id
    FROM distinct_events WHERE possession_team.id IS NOT NULL GROUP BY ALL
)
SELECT match_id, possession AS possession_id, team_id, min("index") AS first_index, max("index") AS last_index,
       count(*) AS event_count, count(*) FILTER (kind = 'Pass') AS pass_count,
       max(clock) - min(clock) AS duration_seconds,
       first(x ORDER BY "index", id) FILTER (team.id = team_id AND x IS NOT NULL) AS first_x,
       last(x ORDER BY "index", id) FILTER (team.id = team_id AND x IS NOT NULL) AS last_x,
       count(*) FILTER (kind = 'Shot') > 0 AS has_shot,
       count(*) FILTER (kind = 'Shot' AND shot.outcome.name = 'Goal') > 0 AS has_goal,
       coalesce(list(kind ORDER BY "index", id) FILTER (kind IS NOT NULL), []) AS event_types
FROM distinct_events LEFT JOIN owners USING (match_id, possession)
GROUP BY ALL
