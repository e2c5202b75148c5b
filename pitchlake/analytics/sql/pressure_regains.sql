-- uses: distinct_events
WITH pressures AS (
    SELECT match_id, team.id AS team_id, x >= 80 AS is_high, EXISTS (
        SELECT 1 FROM distinct_events AS e
        WHERE e.match_id = p.match_id AND e.period = p.period AND e.possession_team.id = p.team.id
          AND (e."index", e.id) > (p."index", p.id) AND e.clock BETWEEN p.clock AND p.clock + 5
    ) AS is_regained
    FROM distinct_events AS p
    WHERE kind = 'Pressure' AND team.id != possession_team.id
)
SELECT match_id, team_id, count(*) AS pressures, count(*) FILTER (is_regained) AS regains,
       count(*) FILTER (is_high) AS high_pressures, count(*) FILTER (is_high AND is_regained) AS high_regains,
       avg(is_regained::INT) AS regain_rate
FROM pressures
GROUP BY ALL
