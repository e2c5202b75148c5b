-- The most recently updated record of each match.
SELECT
    * REPLACE (
        match_id::VARCHAR AS match_id,
        CASE WHEN regexp_full_match(match_date, '\d{4}-\d\d-\d\d') THEN try_cast(match_date AS DATE) END AS match_date
    ),
    competition.competition_id::INT AS competition_id,
    season.season_id::INT AS season_id,
    home_team.home_team_id AS home_id,
    away_team.away_team_id AS away_id
FROM raw_matches
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY last_updated DESC) = 1
