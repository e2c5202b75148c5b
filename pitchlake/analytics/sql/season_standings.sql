-- uses: latest_matches
WITH results AS (
    SELECT competition_id, season_id, unnest([home_id, away_id]) AS team_id,
           unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS conceded
    FROM latest_matches
    WHERE home_id != away_id AND home_score IS NOT NULL AND away_score IS NOT NULL
), records AS (
    SELECT competition_id, season_id, team_id, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points
    FROM results
    GROUP BY competition_id, season_id, team_id
)
SELECT competition_id, season_id, team_id, (rank() OVER league)::INT AS table_rank,
       played, won, drawn, lost, goals_for, goals_against, points
FROM records
WINDOW league AS (
    PARTITION BY competition_id, season_id ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC
)
