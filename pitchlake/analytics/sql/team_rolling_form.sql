-- uses: distinct_events, latest_matches
WITH played AS (
    SELECT match_id, match_date, home_id, away_id,
           coalesce(sum(shot.xg) FILTER (kind = 'Shot' AND team.id = home_id), 0) AS home_xg,
           coalesce(sum(shot.xg) FILTER (kind = 'Shot' AND team.id = away_id), 0) AS away_xg
    FROM latest_matches JOIN distinct_events USING (match_id)
    WHERE match_date IS NOT NULL AND home_id != away_id
    GROUP BY ALL
), sides AS (
    SELECT unnest([home_id, away_id]) AS team_id, match_id, match_date,
           unnest([home_xg, away_xg]) AS xg_for, unnest([away_xg, home_xg]) AS xg_against
    FROM played
)
SELECT *, count(*) OVER recent AS prior_matches, avg(xg_for) OVER recent AS form_xg_for,
       avg(xg_against) OVER recent AS form_xg_against
FROM sides
WINDOW recent AS (PARTITION BY team_id ORDER BY match_date, match_id::BIGINT ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
