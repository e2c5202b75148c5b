-- Each squad member with the number of distinct clock seconds that their spells cover.
-- uses: distinct_events, readable_spells
WITH covered AS (
    SELECT match_id, player_id, unnest(range(start, coalesce(stop, final_clock, 0))) AS clock
    FROM readable_spells
    LEFT JOIN (SELECT match_id, max(clock) AS final_clock FROM distinct_events GROUP BY ALL) USING (match_id)
)
SELECT match_id, player_id, team_id, count(DISTINCT clock) AS seconds_played
FROM (SELECT match_id, player_id, min(team_id) AS team_id FROM squad_entries WHERE player_id IS NOT NULL GROUP BY ALL)
LEFT JOIN covered USING (match_id, player_id)
GROUP BY ALL
