-- uses: distinct_events, readable_spells
SELECT e.match_id, id AS event_id, player.id AS player_id, position_id,
       CASE WHEN start IS NOT NULL THEN 'on_pitch'
            WHEN (e.match_id, player.id) IN (SELECT match_id, player_id FROM squad_entries) THEN 'off_pitch'
            ELSE 'not_listed' END AS status
FROM distinct_events AS e
LEFT JOIN (SELECT * FROM readable_spells WHERE from_period IS NOT NULL AND (stop IS NULL OR to_period IS NOT NULL)) AS s
    ON s.match_id = e.match_id AND s.player_id = player.id
    AND [from_period, start] <= [period, clock] AND (stop IS NULL OR [period, clock] < [to_period, stop])
WHERE player.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.match_id, id ORDER BY from_period DESC, start DESC, position_id) = 1
