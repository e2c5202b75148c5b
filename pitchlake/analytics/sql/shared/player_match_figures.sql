-- Each squad member's counts and sums for each match.
-- uses: distinct_events, squad_entries, typed_tables
SELECT match_id, player_id, team_id, count(*) FILTER (kind = 'Pass') AS passes,
       count(*) FILTER (kind = 'Pass' AND pass.outcome.name IS NULL) AS completed_passes,
       completed_passes / nullif(passes, 0) AS completion_rate,
       count(*) FILTER (kind = 'Pass' AND x < 80 AND end_x >= 80) AS final_third_passes,
       count(*) FILTER (kind = 'Pass' AND end_x >= 102 AND end_y BETWEEN 18 AND 62) AS box_passes,
       count(*) FILTER (kind = 'Ball Receipt*' AND ball_receipt.outcome.name IS NULL) AS receipts,
       count(*) FILTER (kind = 'Shot') AS shots,
       count(*) FILTER (kind = 'Shot' AND shot.outcome.name = 'Goal') AS goals,
       coalesce(sum(shot.xg) FILTER (kind = 'Shot'), 0) AS xg,
       coalesce(sum(distance) FILTER (kind = 'Carry'), 0) AS carry_distance,
       count(*) FILTER (table_name = 'silver_defensive_action') AS defensive_actions
FROM (SELECT match_id, player_id, min(team_id) AS team_id FROM squad_entries WHERE player_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT *, player.id AS player_id FROM distinct_events) USING (match_id, player_id)
LEFT JOIN typed_tables USING (kind)
GROUP BY match_id, player_id, team_id
