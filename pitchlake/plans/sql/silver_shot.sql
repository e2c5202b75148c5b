-- uses: event_spine
SELECT * EXCLUDE (e), e.shot.end_location AS shot_end_location, e.end_x AS shot_end_x, e.end_y AS shot_end_y,
       coalesce(e.shot.end_location[3], 0) AS shot_end_z, e.shot.outcome.name AS shot_outcome_name,
       e.shot.body_part.name AS shot_body_part_name, e.shot.xg AS shot_xg,
       e.shot.outcome.name = 'Goal' AS is_goal, e.distance AS shot_distance
FROM event_spine
WHERE event_type = 'Shot'
