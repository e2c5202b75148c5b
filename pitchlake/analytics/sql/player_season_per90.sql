-- uses: time_played, latest_matches
WITH per_match AS (
    SELECT match_id, player.id AS player_id,
           count(*) FILTER (kind = 'Pass') AS passes, count(*) FILTER (kind = 'Shot') AS shots,
           count(*) FILTER (kind = 'Shot' AND shot.outcome.name = 'Goal') AS goals
    FROM distinct_events
    GROUP BY ALL
), totals AS (
    SELECT competition_id, season_id, player_id, sum(seconds_played / 60) AS "minutes",
           coalesce(sum(passes), 0)::BIGINT AS passes, coalesce(sum(shots), 0)::BIGINT AS shots,
           coalesce(sum(goals), 0)::BIGINT AS goals
    FROM time_played JOIN latest_matches USING (match_id) LEFT JOIN per_match USING (match_id, player_id)
    GROUP BY ALL
)
SELECT *, 90 * passes / nullif("minutes", 0) AS passes_per90, 90 * shots / nullif("minutes", 0) AS shots_per90,
       90 * goals / nullif("minutes", 0) AS goals_per90
FROM totals
