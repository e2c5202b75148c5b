-- uses: distinct_frames, latest_matches
WITH deliveries AS (
    SELECT match_id, event_id, freeze_frame, false AS is_corrected FROM distinct_frames
    UNION ALL
    SELECT match_id::VARCHAR, event_uuid, freeze_frame, true FROM frame_corrections
    QUALIFY row_number() OVER (PARTITION BY match_id, event_uuid ORDER BY received_at DESC, correction_id DESC) = 1
), slots AS (
    SELECT *, unnest(CASE WHEN len(freeze_frame) > 0 THEN range(len(freeze_frame)) ELSE [NULL] END)::INT AS slot
    FROM deliveries JOIN latest_matches USING (match_id)
)
SELECT competition_id, match_id, event_id, slot AS player_track_id,
       entry.teammate IS TRUE AS is_teammate, entry.actor IS TRUE AS is_actor, entry.keeper IS TRUE AS is_keeper,
       CASE WHEN entry.location[1] BETWEEN -5 AND 125 THEN entry.location[1] END AS player_x,
       CASE WHEN entry.location[2] BETWEEN -5 AND 85 THEN entry.location[2] END AS player_y,
       is_corrected
FROM (SELECT *, freeze_frame[slot + 1] AS entry FROM slots)
QUALIFY is_corrected = max(is_corrected) OVER (PARTITION BY match_id, event_id, slot)
