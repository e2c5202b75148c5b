-- uses: distinct_events, actor_distances
SELECT team.id AS team_id, CASE WHEN room <= 2 THEN 'tight' WHEN room <= 5 THEN 'close' ELSE 'free' END AS space_band,
       count(*) AS passes, count(*) FILTER (pass.outcome.name IS NULL) AS completed_passes,
       avg((pass.outcome.name IS NULL)::INT) AS completion_rate
FROM distinct_events
JOIN (SELECT match_id, event_id AS id, min(yards) AS room FROM actor_distances GROUP BY ALL) USING (match_id, id)
WHERE kind = 'Pass' AND team.id IS NOT NULL AND room IS NOT NULL
GROUP BY ALL
