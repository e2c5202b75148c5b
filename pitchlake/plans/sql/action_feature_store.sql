-- uses: distinct_events, latest_matches, visible_players
WITH actions AS (
    SELECT match_id, id, "index", kind, team.id AS team_id, player.id AS player_id, possession, x, y, match_date,
           pass.outcome.name IS NULL AS is_complete, kind = 'Shot' AND shot.outcome.name = 'Goal' AS is_goal
    FROM distinct_events LEFT JOIN latest_matches USING (match_id)
    WHERE kind IN ('Pass', 'Carry', 'Shot') AND team.id IS NOT NULL
), ahead AS (
    SELECT a.match_id, a.id, count(*) FILTER (NOT p.teammate AND p.x > a.x) AS opponents_ahead
    FROM actions AS a
    JOIN distinct_frames AS f ON f.match_id = a.match_id AND f.event_id = a.id AND len(f.freeze_frame) > 0
    LEFT JOIN visible_players AS p ON p.match_id = a.match_id AND p.event_id = a.id
    WHERE a.x IS NOT NULL AND a.y IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, id AS event_id, kind AS event_type, team_id, player_id,
       lag(kind) OVER (PARTITION BY match_id, team_id, possession ORDER BY "index", id) AS previous_type,
       (SELECT count(*) FILTER (g.team_id = a.team_id) - count(*) FILTER (g.team_id != a.team_id)
        FROM actions AS g
        WHERE g.is_goal AND g.match_id = a.match_id AND (g."index", g.id) < (a."index", a.id)) AS score_difference,
       sqrt((120 - x) ^ 2 + (40 - y) ^ 2) AS goal_distance,
       opponents_ahead,
       (SELECT avg(p.is_complete::INT)
        FROM actions AS p
        WHERE p.kind = 'Pass' AND p.player_id = a.player_id AND p.match_date < a.match_date) AS prior_completion
FROM actions AS a LEFT JOIN ahead USING (match_id, id)
