-- uses: distinct_events
WITH sides AS (
    SELECT match_id, team.id AS team_id,
           count(*) FILTER (kind IN ('50/50', 'Duel', 'Foul Committed', 'Interception') AND x >= 48) AS challenges
    FROM distinct_events
    WHERE team.id IS NOT NULL
    GROUP BY ALL
), faced AS (
    SELECT *, (
        SELECT count(*) FROM distinct_events AS e
        WHERE e.match_id = sides.match_id AND e.team.id != sides.team_id AND kind = 'Pass' AND x <= 72
    ) AS passes_allowed
    FROM sides
)
SELECT match_id, team_id, passes_allowed, challenges, passes_allowed / nullif(challenges, 0) AS passes_per_challenge
FROM faced
