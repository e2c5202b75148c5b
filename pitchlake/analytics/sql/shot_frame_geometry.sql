-- uses: distinct_events
WITH shots AS (
    SELECT *, CASE WHEN len(shot.freeze_frame) > 0 THEN [
        {px: p.location[1], py: p.location[2], is_keeper: (p.position.id = 1) IS TRUE} FOR p IN shot.freeze_frame
        IF NOT p.teammate AND p.location[1] BETWEEN -5 AND 125 AND p.location[2] BETWEEN -5 AND 85
    ] END AS opponents
    FROM distinct_events
    WHERE kind = 'Shot' AND x IS NOT NULL AND y IS NOT NULL
)
SELECT match_id, id AS event_id, sqrt((120 - x) ^ 2 + (40 - y) ^ 2) AS goal_distance,
       CASE WHEN x != 120 OR y NOT IN (36, 44)
            THEN atan2(44 - y, abs(120 - x)) - atan2(36 - y, abs(120 - x)) END AS goal_angle,
       len([o FOR o IN opponents IF NOT o.is_keeper AND CASE
           WHEN x = 120 THEN o.px = 120 AND o.py BETWEEN least(y, 36) AND greatest(y, 44)
           ELSE o.px BETWEEN least(x, 120) AND greatest(x, 120)
               AND (o.py - y) * abs(120 - x) BETWEEN (36 - y) * abs(o.px - x) AND (44 - y) * abs(o.px - x)
       END]) AS defenders_in_cone,
       [sqrt((o.px - x) ^ 2 + (o.py - y) ^ 2) FOR o IN opponents IF o.is_keeper][1] AS keeper_distance
FROM shots
