-- uses: distinct_events, back_line_gaps
WITH changes AS (
    SELECT g.*, team.id AS team_id, possession AS possession_id, lag(event_id) OVER attack AS previous_event_id,
           clock - lag(clock) OVER attack AS elapsed_seconds, gap_width - lag(gap_width) OVER attack AS growth,
           sqrt((gap_dx - lag(gap_dx) OVER attack) ^ 2 + (gap_dy - lag(gap_dy) OVER attack) ^ 2) AS shift,
           growth * exp(-sqrt((120 - mid_x) ^ 2 + (40 - mid_y) ^ 2) / 30) AS danger
    FROM back_line_gaps AS g JOIN distinct_events AS e ON e.match_id = g.match_id AND e.id = g.event_id
    WHERE team.id = possession_team.id
    WINDOW attack AS (PARTITION BY g.match_id, period, possession, team.id, gap_number ORDER BY "index", id)
)
SELECT match_id, event_id, previous_event_id, team_id, possession_id, elapsed_seconds, max(gap_width) AS widest_gap,
       sum(greatest(growth, 0)) AS opened, sum(greatest(-growth, 0)) AS closed, sum(shift) AS vector_shift,
       sum(danger / greatest(elapsed_seconds, 1)) AS gap_vector_index,
       last(gap_number ORDER BY danger, gap_number) FILTER (danger > 0) AS weak_gap,
       last(mid_x ORDER BY danger, gap_number) FILTER (danger > 0) AS weak_x,
       last(mid_y ORDER BY danger, gap_number) FILTER (danger > 0) AS weak_y
FROM changes
WHERE previous_event_id IS NOT NULL
GROUP BY ALL
