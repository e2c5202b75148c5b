-- Every entry of every lineup; a lineup without any has one of nulls.
SELECT match_id::VARCHAR AS match_id, team_id, team_name, slot, unnest(lineup[slot])
FROM (SELECT *, unnest(generate_series(1, greatest(len(lineup), 1))) AS slot FROM (SELECT DISTINCT * FROM raw_lineups))
