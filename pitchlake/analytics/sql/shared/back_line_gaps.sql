-- The three gaps between the four deepest outfield opponents of each frame.
-- uses: visible_players
WITH back_line AS (
    SELECT * FROM visible_players
    WHERE NOT (teammate OR keeper OR actor)
    QUALIFY count(*) OVER (PARTITION BY match_id, event_id) >= 4
        AND row_number() OVER (PARTITION BY match_id, event_id ORDER BY x DESC, slot) <= 4
)
SELECT match_id, event_id, (row_number() OVER across)::INT AS gap_number,
       lead(x) OVER across - x AS gap_dx, lead(y) OVER across - y AS gap_dy,
       sqrt(gap_dx ^ 2 + gap_dy ^ 2) AS gap_width, x + gap_dx / 2 AS mid_x, y + gap_dy / 2 AS mid_y
FROM back_line
WINDOW across AS (PARTITION BY match_id, event_id ORDER BY y, slot)
QUALIFY gap_number <= 3
