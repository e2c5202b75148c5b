-- uses: valued_moves, latest_matches
SELECT competition_id, season_id, player_id, count(*) AS moves,
       coalesce(sum(xt_added) FILTER (event_type = 'Pass'), 0) AS xt_from_passes,
       coalesce(sum(xt_added) FILTER (event_type = 'Carry'), 0) AS xt_from_carries,
       sum(xt_added) AS xt_added
FROM valued_moves JOIN latest_matches USING (match_id)
WHERE player_id IS NOT NULL
GROUP BY ALL
