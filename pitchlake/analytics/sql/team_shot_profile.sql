-- uses: distinct_events, latest_matches
SELECT competition_id, season_id, team.id AS team_id, count(*) AS shots,
       count(*) FILTER (shot.outcome.name IN ('Post', 'Goal', 'Blocked', 'Saved', 'Saved To Post')) AS on_target,
       count(*) FILTER (shot.outcome.name = 'Goal') AS goals, coalesce(sum(shot.xg), 0) AS xg,
       avg(distance) AS mean_distance, median(distance) AS median_distance
FROM distinct_events JOIN latest_matches USING (match_id)
WHERE kind = 'Shot' AND team.id IS NOT NULL
GROUP BY ALL
