-- uses: distinct_events, readable_spells
WITH met AS (
    SELECT p.team_id, p.player_id, e.team.id = p.team_id AS is_for, shot.outcome.name = 'Goal' AS is_goal, shot.xg,
           EXISTS (
               FROM readable_spells AS s
               WHERE s.match_id = p.match_id AND s.listed_by = p.team_id AND s.player_id = p.player_id
                 AND (s.from_period < e.period OR s.from_period = e.period AND s.start <= e.clock)
                 AND (s.stop IS NULL OR s.to_period > e.period OR s.to_period = e.period AND s.stop > e.clock)
           ) AS is_on
    FROM (SELECT DISTINCT match_id, team_id, player_id FROM squad_entries WHERE player_id IS NOT NULL) AS p
    LEFT JOIN distinct_events AS e ON e.match_id = p.match_id AND kind = 'Shot' AND e.team.id IS NOT NULL
)
SELECT team_id, player_id,
       count(*) FILTER (is_goal AND is_on AND is_for) AS on_goals_for,
       count(*) FILTER (is_goal AND is_on AND NOT is_for) AS on_goals_against,
       coalesce(sum(xg) FILTER (is_on AND is_for), 0) AS on_xg_for,
       coalesce(sum(xg) FILTER (is_on AND NOT is_for), 0) AS on_xg_against,
       count(*) FILTER (is_goal AND NOT is_on AND is_for) AS off_goals_for,
       count(*) FILTER (is_goal AND NOT is_on AND NOT is_for) AS off_goals_against,
       coalesce(sum(xg) FILTER (NOT is_on AND is_for), 0) AS off_xg_for,
       coalesce(sum(xg) FILTER (NOT is_on AND NOT is_for), 0) AS off_xg_against
FROM met
GROUP BY ALL
