-- uses: distinct_events, distinct_frames
WITH all_points(match_id, source, p) AS (
    SELECT match_id, 'start', location FROM distinct_events
    UNION ALL SELECT match_id, 'pass_end', pass.end_location FROM distinct_events
    UNION ALL SELECT match_id, 'shot_end', shot.end_location FROM distinct_events
    UNION ALL SELECT match_id, 'carry_end', carry.end_location FROM distinct_events
    UNION ALL SELECT match_id, 'shot_frame', unnest(shot.freeze_frame).location FROM distinct_events
    UNION ALL SELECT match_id, 'frame', unnest(freeze_frame).location FROM distinct_frames
)
SELECT match_id, source, count(*) AS points, count(*) FILTER (p[1] IS NULL OR p[2] IS NULL) AS incomplete,
       count(*) FILTER (p[1] NOT BETWEEN -5 AND 125) AS bad_x, count(*) FILTER (p[2] NOT BETWEEN -5 AND 85) AS bad_y,
       count(*) FILTER (p[1] BETWEEN -5 AND 125 AND p[2] BETWEEN -5 AND 85) AS "valid"
FROM all_points
WHERE p IS NOT NULL
GROUP BY ALL
