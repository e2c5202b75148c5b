-- uses: squad_entries, latest_matches
SELECT competition_id, match_id, team_id, team_name, player_id, player_name, jersey_number, position_id,
       "position" AS position_name, "from" AS from_time, "to" AS to_time, from_period, to_period,
       start_reason, end_reason
FROM (SELECT *, unnest(positions, recursive := true) FROM squad_entries) JOIN latest_matches USING (match_id)
QUALIFY row_number() OVER (
    PARTITION BY match_id, player_id, position_id, "from", from_period
    ORDER BY team_id, team_name, player_name, jersey_number, "position", "to", to_period, start_reason, end_reason
) = 1
