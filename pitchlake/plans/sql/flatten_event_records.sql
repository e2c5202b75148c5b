SELECT id, match_id, "index", period, "timestamp", "minute", "second",
       "type".name AS type_name, play_pattern.name AS play_pattern_name,
       player.id AS player_id, player.name AS player_name, team.id AS team_id, team.name AS team_name,
       possession, possession_team.id AS possession_team_id, possession_team.name AS possession_team_name,
       location, under_pressure IS TRUE AS under_pressure, duration, related_events,
       pass.end_location AS pass_end_location,
       CASE WHEN pass.end_location[1] BETWEEN -5 AND 125 THEN pass.end_location[1] END AS pass_end_x,
       CASE WHEN pass.end_location[2] BETWEEN -5 AND 85 THEN pass.end_location[2] END AS pass_end_y,
       coalesce(pass.end_location[3], 0) AS pass_end_z,
       pass.outcome.name AS pass_outcome_name, pass.goal_assist IS TRUE AS pass_goal_assist,
       pass.recipient.id AS pass_recipient_id, pass.recipient.name AS pass_recipient_name,
       pass.body_part.name AS pass_body_part_name, pass.height.name AS pass_height_name,
       ball_receipt.outcome.name AS ball_receipt_outcome_name,
       shot.end_location AS shot_end_location,
       CASE WHEN shot.end_location[1] BETWEEN -5 AND 125 THEN shot.end_location[1] END AS shot_end_x,
       CASE WHEN shot.end_location[2] BETWEEN -5 AND 85 THEN shot.end_location[2] END AS shot_end_y,
       coalesce(shot.end_location[3], 0) AS shot_end_z,
       shot.outcome.name AS shot_outcome_name, shot.body_part.name AS shot_body_part_name,
       shot.xg AS shot_xg, shot.freeze_frame AS shot_freeze_frame,
       carry.end_location AS carry_end_location,
       CASE WHEN carry.end_location[1] BETWEEN -5 AND 125 THEN carry.end_location[1] END AS carry_end_x,
       CASE WHEN carry.end_location[2] BETWEEN -5 AND 85 THEN carry.end_location[2] END AS carry_end_y,
       coalesce(carry.end_location[3], 0) AS carry_end_z,
       duel.outcome.name AS duel_outcome_name, interception.outcome.name AS interception_outcome_name,
       clearance.aerial_won IS TRUE AS clearance_aerial_won, block.deflection IS TRUE AS block_deflection,
       fifty_fifty.outcome.name AS fifty_fifty_outcome_name,
       foul_committed.advantage IS TRUE AS foul_committed_advantage,
       foul_committed.card.name AS foul_committed_card_name, received_at
FROM raw_events
