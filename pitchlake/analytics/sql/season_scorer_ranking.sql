-- uses: distinct_events, latest_matches
WITH shooters AS (
    SELECT competition_id, season_id, player.id AS player_id, count(*) FILTER (shot.outcome.name = 'Goal') AS goals,
           count(*) AS shots, coalesce(sum(shot.xg), 0) AS xg
    FROM distinct_events JOIN latest_matches USING (match_id)
    WHERE kind = 'Shot' AND player.id IS NOT NULL
    GROUP BY ALL
)
SELECT competition_id, season_id, player_id,
       (rank() OVER (PARTITION BY competition_id, season_id ORDER BY goals DESC))::INT AS scorer_rank, goals, shots, xg
FROM shooters
QUALIFY goals >= 1 AND scorer_rank <= 10
