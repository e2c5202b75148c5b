-- uses: distinct_events, latest_matches
WITH slots AS (
    SELECT *, unnest(generate_series(1, greatest(len(shot.freeze_frame), 1))) AS slot
    FROM distinct_events JOIN latest_matches USING (match_id)
    WHERE kind = 'Shot'
)
SELECT competition_id, match_id, "index", id AS event_id,
       entry.player.id AS freeze_player_id, entry.player.name AS freeze_player_name,
       entry.position.id AS freeze_position_id, entry.position.name AS freeze_position_name,
       entry.teammate AS is_teammate, entry.position.id = 1 AS is_keeper,
       entry.location[1] AS freeze_x, entry.location[2] AS freeze_y
FROM (SELECT *, shot.freeze_frame[slot] AS entry FROM slots)
QUALIFY slot = min(slot) OVER (PARTITION BY match_id, id, entry.player.id)
