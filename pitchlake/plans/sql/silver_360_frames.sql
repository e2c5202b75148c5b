-- uses: distinct_frames, latest_matches
WITH slots AS (
    SELECT *, unnest(CASE WHEN len(freeze_frame) > 0 THEN range(len(freeze_frame)) ELSE [NULL] END)::INT AS slot
    FROM distinct_frames JOIN latest_matches USING (match_id)
)
SELECT competition_id, match_id, event_id, visible_area, slot AS player_track_id,
       entry.teammate IS TRUE AS is_teammate, entry.actor IS TRUE AS is_actor, entry.keeper IS TRUE AS is_keeper,
       CASE WHEN entry.location[1] BETWEEN -5 AND 125 THEN entry.location[1] END AS player_x,
       CASE WHEN entry.location[2] BETWEEN -5 AND 85 THEN entry.location[2] END AS player_y
FROM (SELECT *, freeze_frame[slot + 1] AS entry FROM slots)
