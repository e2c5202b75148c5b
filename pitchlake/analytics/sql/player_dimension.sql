-- uses: squad_entries
SELECT player_id,
       (SELECT s.player_name FROM squad_entries AS s WHERE s.player_id = p.player_id AND s.player_name IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT s.match_id) DESC, 1 LIMIT 1) AS player_name,
       (SELECT s.country.name FROM squad_entries AS s WHERE s.player_id = p.player_id AND s.country.name IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT s.match_id) DESC, 1 LIMIT 1) AS country_name,
       count(DISTINCT p.player_name) AS spellings, count(DISTINCT team_id) AS teams,
       count(DISTINCT match_id) AS squad_matches,
       count(DISTINCT match_id) FILTER (len(positions) > 0) AS played_matches,
       count(DISTINCT match_id) FILTER (positions[1].start_reason = 'Starting XI') AS starts
FROM squad_entries AS p
WHERE player_id IS NOT NULL
GROUP BY player_id
