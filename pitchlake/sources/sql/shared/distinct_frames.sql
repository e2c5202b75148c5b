-- Each tracking frame once.
SELECT DISTINCT match_id::VARCHAR AS match_id, event_uuid AS event_id, visible_area, freeze_frame, received_at
FROM raw_frames
