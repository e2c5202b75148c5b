-- uses: event_spine
SELECT * EXCLUDE (e), e.pass.end_location AS pass_end_location, e.end_x AS pass_end_x, e.end_y AS pass_end_y,
       coalesce(e.pass.outcome.name, 'Complete') AS pass_outcome_name, e.pass.goal_assist IS TRUE AS pass_goal_assist,
       e.pass.recipient.id AS pass_recipient_id, e.pass.recipient.name AS pass_recipient_name,
       e.pass.body_part.name AS pass_body_part_name, e.pass.height.name AS pass_height_name,
       e.pass.outcome.name IS NULL AS is_pass_complete,
       start_x < 80 AND e.end_x >= 80 AS is_pass_to_final_third,
       e.end_x >= 102 AND e.end_y BETWEEN 18 AND 62 AS is_pass_into_penalty_box
FROM event_spine
WHERE event_type = 'Pass'
