-- uses: squad_entries, latest_matches
WITH appearances AS (
    SELECT player_id, match_id::BIGINT AS match_number, match_date, min(team_id) AS team_id
    FROM squad_entries JOIN latest_matches USING (match_id)
    WHERE player_id IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_number) AS overall,
           row_number() OVER (PARTITION BY player_id, team_id ORDER BY match_date, match_number) AS for_team
    FROM appearances
), stints AS (
    SELECT player_id, team_id, min(overall) AS begins, min(match_date) AS valid_from, count(*) AS match_count
    FROM numbered
    GROUP BY player_id, team_id, overall - for_team
)
SELECT player_id, (row_number() OVER career)::INT AS stint_number, team_id, valid_from,
       lead(valid_from) OVER career AS valid_to, match_count
FROM stints
WINDOW career AS (PARTITION BY player_id ORDER BY begins)
