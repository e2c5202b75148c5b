-- The true numbers that approx_distinct_players estimates.
-- uses: distinct_events, latest_matches
SELECT ['season', 'competition', NULL, 'all'][1 + grouping(competition_id, season_id)] AS level,
       competition_id, season_id, count(DISTINCT player.id) AS players, count(DISTINCT match_id) AS match_count
FROM distinct_events JOIN latest_matches USING (match_id)
GROUP BY ROLLUP (competition_id, season_id)
