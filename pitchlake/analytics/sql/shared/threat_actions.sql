-- Shots and moves with their cell of the 16 by 12 grid, and for a successful move the cell where it ended.
-- uses: distinct_events
SELECT *, kind = 'Shot' AND shot.outcome.name = 'Goal' AS is_goal,
       12 * least(greatest(floor(x * 16 / 120), 0), 15) + least(greatest(floor(y * 12 / 80), 0), 11) AS cell,
       CASE WHEN distance IS NOT NULL AND (kind = 'Carry' OR (kind = 'Pass' AND pass.outcome.name IS NULL)) THEN
           12 * least(greatest(floor(end_x * 16 / 120), 0), 15) + least(greatest(floor(end_y * 12 / 80), 0), 11)
       END AS end_cell
FROM distinct_events
WHERE kind IN ('Shot', 'Pass', 'Carry') AND x IS NOT NULL AND y IS NOT NULL
