-- uses: latest_matches
WITH events AS (
    SELECT * FROM (SELECT * FROM event_corrections UNION ALL BY NAME SELECT * FROM raw_events)
    QUALIFY row_number() OVER (
        PARTITION BY match_id, id ORDER BY correction_id IS NULL, received_at DESC, correction_id DESC) = 1
), frames AS (
    SELECT * FROM (SELECT * FROM frame_corrections UNION ALL BY NAME SELECT * FROM raw_frames)
    QUALIFY row_number() OVER (
        PARTITION BY match_id, event_uuid ORDER BY correction_id IS NULL, received_at DESC, correction_id DESC) = 1
), taken_out AS (
    SELECT match_id, id, count(*) AS defenders
    FROM events JOIN (SELECT match_id, event_uuid AS id, unnest(freeze_frame) AS entry FROM frames) USING (match_id, id)
    WHERE "type".name = 'Pass' AND pass.outcome.name IS NULL
      AND (entry.teammate OR entry.keeper OR entry.actor) IS NOT TRUE
      AND -5 <= location[1] AND location[1] < entry.location[1]
      AND entry.location[1] < pass.end_location[1] AND pass.end_location[1] <= 125
      AND location[2] BETWEEN -5 AND 85 AND entry.location[2] BETWEEN -5 AND 85
      AND pass.end_location[2] BETWEEN -5 AND 85
    GROUP BY ALL
)
SELECT competition_id, m.match_id, team.id AS team_id,
       count(*) FILTER ("type".name = 'Pass') AS passes,
       count(*) FILTER ("type".name = 'Shot') AS shots,
       count(*) FILTER ("type".name = 'Shot' AND shot.outcome.name = 'Goal') AS goals,
       coalesce(sum(shot.xg) FILTER ("type".name = 'Shot'), 0) AS xg,
       coalesce(sum(defenders), 0)::BIGINT AS bypassed
FROM events
LEFT JOIN taken_out USING (match_id, id)
JOIN latest_matches AS m ON m.match_id = events.match_id::VARCHAR
WHERE team.id IS NOT NULL
GROUP BY ALL
