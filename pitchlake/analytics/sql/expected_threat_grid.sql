-- uses: cell_threats
SELECT (t.cell // 12)::INT AS cell_x, (t.cell % 12)::INT AS cell_y, count(*) FILTER (kind = 'Shot') AS shots,
       count(*) FILTER (is_goal) AS goals, count(*) FILTER (kind != 'Shot') AS moves, xt
FROM cell_threats AS t LEFT JOIN threat_actions AS a ON a.cell = t.cell
GROUP BY ALL
