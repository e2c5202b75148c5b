-- uses: current_events, latest_matches
SELECT competition_id, match_id, id AS event_id, "index", kind AS event_type,
       player.id AS player_id, team.id AS team_id,
       CASE WHEN location[1] BETWEEN -5 AND 125 THEN location[1] END AS start_x,
       CASE WHEN location[2] BETWEEN -5 AND 85 THEN location[2] END AS start_y,
       under_pressure IS TRUE AS is_under_pressure, coalesce(duration, 0) AS event_duration,
       if(was_delivered, '2025-08-01 00:00:00+00', '2025-08-02 00:00:00+00')::TIMESTAMPTZ AS _silver_inserted_at,
       if(correction_id IS NULL, '2025-08-01 00:00:00+00', '2025-08-02 00:00:00+00')::TIMESTAMPTZ AS _silver_updated_at
FROM current_events
JOIN latest_matches USING (match_id)
LEFT JOIN (SELECT match_id, id, true AS was_delivered FROM distinct_events) USING (match_id, id)
