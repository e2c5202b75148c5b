-- uses: squad_entries, latest_matches
SELECT competition_id, match_id, team_id, team_name, player_id, player_name, player_nickname, jersey_number,
       country.name AS country_name, (len(positions) > 0) IS TRUE AS has_played,
       (positions[1].start_reason = 'Starting XI') IS TRUE AS is_starter,
       positions[1].position_id AS starting_position_id, positions[1].position AS starting_position_name
FROM squad_entries JOIN latest_matches USING (match_id)
QUALIFY row_number() OVER (PARTITION BY match_id, player_id ORDER BY team_id, slot) = 1
