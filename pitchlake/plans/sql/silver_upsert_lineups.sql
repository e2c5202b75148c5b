-- uses: last_lineup_corrections, latest_matches
WITH loads AS (
    SELECT DISTINCT match_id, team_id, lineup, false AS is_corrected FROM raw_lineups
    UNION ALL
    SELECT match_id, team_id, lineup, true FROM last_lineup_corrections
), entries AS (
    SELECT match_id::VARCHAR AS match_id, team_id, is_corrected, slot, unnest(lineup[slot])
    FROM (SELECT *, unnest(generate_series(1, greatest(len(lineup), 1))) AS slot FROM loads)
), spells AS (
    SELECT match_id, player_id, bool_or(is_corrected) AS is_corrected
    FROM (SELECT match_id, player_id, is_corrected, unnest(positions, recursive := true) FROM entries)
    GROUP BY match_id, player_id, position_id, "from", from_period
), totals AS (
    SELECT match_id, player_id, count(*) AS spells, count(*) FILTER (is_corrected) AS corrected FROM spells GROUP BY ALL
)
SELECT competition_id, e.match_id, e.player_id, team_id, player_name, jersey_number,
       (len(positions) > 0) IS TRUE AS has_played, is_corrected,
       coalesce(spells, 0) AS spells, coalesce(corrected, 0) AS corrected_spells
FROM entries AS e
JOIN latest_matches USING (match_id)
LEFT JOIN totals AS t ON t.match_id = e.match_id AND t.player_id IS NOT DISTINCT FROM e.player_id
QUALIFY row_number() OVER (PARTITION BY e.match_id, e.player_id ORDER BY is_corrected DESC, team_id, slot) = 1
