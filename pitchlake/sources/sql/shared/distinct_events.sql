-- Each event once, with its match id as text, its clock in seconds and its coordinates within bounds.
SELECT DISTINCT ON (match_id, id)
    * REPLACE (match_id::VARCHAR AS match_id),
    "type".name AS kind,
    60 * "minute" + "second" AS clock,
    CASE WHEN location[1] BETWEEN -5 AND 125 THEN location[1] END AS x,
    CASE WHEN location[2] BETWEEN -5 AND 85 THEN location[2] END AS y,
    CASE "type".name
        WHEN 'Pass' THEN pass.end_location WHEN 'Carry' THEN carry.end_location WHEN 'Shot' THEN shot.end_location
    END AS end_location,
    CASE WHEN end_location[1] BETWEEN -5 AND 125 THEN end_location[1] END AS end_x,
    CASE WHEN end_location[2] BETWEEN -5 AND 85 THEN end_location[2] END AS end_y,
    sqrt((end_x - x) ^ 2 + (end_y - y) ^ 2) AS distance
FROM raw_events
