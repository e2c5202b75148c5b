-- uses: distinct_events, latest_matches
SELECT match_id, home_score, away_score,
       count(*) FILTER (is_goal AND team.id = home_id) AS home_goals,
       count(*) FILTER (is_goal AND team.id = away_id AND away_id IS DISTINCT FROM home_id) AS away_goals,
       count(*) FILTER (is_goal) - home_goals - away_goals AS other_goals,
       CASE WHEN count(id) = 0 THEN 'no_events'
            WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score'
            WHEN [home_goals, away_goals, other_goals] = [home_score, away_score, 0] THEN 'agrees'
            ELSE 'differs' END AS status
FROM latest_matches
LEFT JOIN (SELECT *, kind = 'Shot' AND shot.outcome.name = 'Goal' AS is_goal FROM distinct_events) USING (match_id)
GROUP BY match_id, home_score, away_score
