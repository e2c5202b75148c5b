-- uses: distinct_events, latest_matches
WITH earliest AS (
    SELECT match_id::VARCHAR AS match_id,
           first([competition.competition_id, season.season_id] ORDER BY last_updated) AS listing
    FROM raw_matches
    GROUP BY ALL
)
SELECT competition_id, season_id, match_id, count(*) AS row_count,
       listing IS DISTINCT FROM [competition_id, season_id] AS was_moved
FROM distinct_events JOIN latest_matches USING (match_id) JOIN earliest USING (match_id)
GROUP BY ALL
