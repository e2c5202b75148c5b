-- uses: distinct_events, typed_tables
WITH totals AS (
    SELECT match_id, team.id AS team_id, count(*) FILTER (kind = 'Pass') AS passes,
           count(*) FILTER (kind = 'Pass' AND pass.outcome.name IS NULL) AS completed_passes,
           completed_passes / nullif(passes, 0) AS completion_rate, count(*) FILTER (kind = 'Shot') AS shots,
           count(*) FILTER (kind = 'Shot' AND shot.outcome.name = 'Goal') AS goals,
           coalesce(sum(shot.xg) FILTER (kind = 'Shot'), 0) AS xg,
           count(*) FILTER (table_name = 'silver_defensive_action') AS defensive_actions
    FROM distinct_events LEFT JOIN typed_tables USING (kind)
    WHERE team.id IS NOT NULL
    GROUP BY match_id, team.id
)
SELECT *, (
    SELECT sum(if(possession_team.id = team_id, duration, 0)) / sum(duration)
    FROM distinct_events AS e
    WHERE e.match_id = totals.match_id AND possession_team.id IS NOT NULL AND duration > 0
) AS possession_share
FROM totals
