-- The threat of every cell after five steps from zero.
-- uses: threat_actions
WITH RECURSIVE threats(step, cell, xt) AS (
    SELECT 0, unnest(range(192)), 0::DOUBLE
    UNION ALL
    SELECT here.step + 1, here.cell, coalesce(sum(if(is_goal, 1, there.xt)) / count(*), 0)
    FROM threats AS here
    LEFT JOIN threat_actions AS a ON a.cell = here.cell
    LEFT JOIN threats AS there ON there.cell = a.end_cell
    WHERE here.step < 5
    GROUP BY here.step, here.cell
)
SELECT cell, xt FROM threats WHERE step = 5
