-- uses: distinct_events
WITH acted AS (
    SELECT *, kind = 'Shot' AND shot.outcome.name = 'Goal' AS is_goal FROM distinct_events WHERE team.id IS NOT NULL
), margins AS (
    SELECT e.match_id, e.id, sum(if(g.team.id = e.team.id, 1, -1)) AS margin
    FROM acted AS e JOIN acted AS g ON g.match_id = e.match_id AND (g."index", g.id) < (e."index", e.id)
    WHERE g.is_goal
    GROUP BY ALL
)
SELECT team.id AS team_id,
       CASE WHEN margin > 0 THEN 'leading' WHEN margin < 0 THEN 'trailing' ELSE 'level' END AS game_state,
       count(*) AS event_count, count(*) FILTER (kind = 'Pass') AS passes,
       count(*) FILTER (kind = 'Pass' AND pass.outcome.name IS NULL) AS completed_passes,
       count(*) FILTER (kind = 'Shot') AS shots, count(*) FILTER (is_goal) AS goals,
       coalesce(sum(shot.xg) FILTER (kind = 'Shot'), 0) AS xg
FROM acted LEFT JOIN margins USING (match_id, id)
GROUP BY ALL
