-- The columns that all silver event tables share, and the whole source row as e.
-- uses: distinct_events, latest_matches
SELECT competition_id, season_id, match_id, "index", id AS event_id, period, "timestamp", "minute", "second",
       kind AS event_type, player.id AS player_id, player.name AS player_name,
       team.id AS team_id, team.name AS team_name, location AS start_location, x AS start_x, y AS start_y,
       possession AS possession_id, possession_team.id AS possession_team_id,
       possession_team.name AS possession_team_name, under_pressure IS TRUE AS is_under_pressure,
       play_pattern.name AS play_pattern_name, coalesce(duration, 0) AS event_duration, related_events, e
FROM distinct_events AS e JOIN latest_matches USING (match_id)
