-- uses: latest_matches
SELECT match_id, competition_id, nullif(competition.competition_name, '') AS competition_name,
       season_id, nullif(season.season_name, '') AS season_name, match_date,
       home_id AS home_team_id, away_id AS away_team_id, home_score, away_score, match_status,
       last_updated > first_updated AS was_updated
FROM latest_matches
JOIN (SELECT match_id::VARCHAR AS match_id, min(last_updated) AS first_updated FROM raw_matches GROUP BY ALL)
    USING (match_id)
