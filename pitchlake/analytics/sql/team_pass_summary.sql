-- uses: distinct_events
SELECT team.id AS team_id, count(*) AS passes, count(*) FILTER (pass.outcome.name IS NULL) AS completed_passes,
       completed_passes / passes AS completion_rate, count(*) FILTER (x < 80 AND end_x >= 80) AS final_third_passes,
       count(*) FILTER (end_x >= 102 AND end_y BETWEEN 18 AND 62) AS box_passes
FROM distinct_events
WHERE kind = 'Pass' AND team.id IS NOT NULL
GROUP BY team.id
