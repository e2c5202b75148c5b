-- uses: distinct_events, last_lineup_corrections
WITH current_lineups AS (
    SELECT match_id, team_id, lineup FROM last_lineup_corrections
    UNION ALL
    SELECT match_id, team_id, lineup FROM raw_lineups ANTI JOIN last_lineup_corrections USING (match_id, team_id)
), entries AS (
    SELECT match_id::VARCHAR AS match_id, team_id, entry.player_id, entry.positions
    FROM (SELECT *, unnest(lineup) AS entry FROM current_lineups)
    WHERE entry.player_id IS NOT NULL
), spells AS (
    SELECT match_id, player_id,
           try(60 * split_part("from", ':', 1)::BIGINT + split_part("from", ':', 2)::BIGINT) AS start,
           try(60 * split_part("to", ':', 1)::BIGINT + split_part("to", ':', 2)::BIGINT) AS stop
    FROM (SELECT match_id, player_id, unnest(positions, recursive := true) FROM entries)
    WHERE regexp_full_match("from", '\d{1,3}:[0-5]\d') AND regexp_full_match("to", '\d{1,3}:[0-5]\d') IS NOT FALSE
), covered AS (
    SELECT match_id, player_id, unnest(range(start, coalesce(stop, final_clock, 0))) AS clock
    FROM spells
    LEFT JOIN (SELECT match_id, max(clock) AS final_clock FROM distinct_events GROUP BY ALL) USING (match_id)
), played AS (
    SELECT match_id, player_id, min(team_id) AS team_id, count(DISTINCT clock) / 60 AS minutes_played
    FROM entries LEFT JOIN covered USING (match_id, player_id)
    GROUP BY ALL
)
SELECT match_id, player_id, team_id, minutes_played,
       count(*) FILTER (kind = 'Pass') AS passes, count(*) FILTER (kind = 'Shot') AS shots,
       90 * passes / nullif(minutes_played, 0) AS passes_per90, 90 * shots / nullif(minutes_played, 0) AS shots_per90
FROM played
LEFT JOIN (SELECT match_id, player.id AS player_id, kind FROM distinct_events) USING (match_id, player_id)
GROUP BY match_id, player_id, team_id, minutes_played
