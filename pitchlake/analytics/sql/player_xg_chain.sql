-- uses: distinct_events
WITH attacks AS (
    SELECT list(DISTINCT player.id) AS players, list(player.id) FILTER (kind = 'Shot') AS shooters,
           coalesce(sum(shot.xg) FILTER (kind = 'Shot'), 0) AS worth
    FROM distinct_events
    WHERE kind IN ('Pass', 'Carry', 'Shot') AND team.id IS NOT NULL
    GROUP BY match_id, possession, team.id
)
SELECT player_id, count(*) AS attacks, count(shooters) AS shot_attacks, sum(worth) AS xg_chain,
       sum(if(list_contains(shooters, player_id), 0, worth)) AS xg_buildup
FROM (SELECT *, unnest(players) AS player_id FROM attacks)
WHERE player_id IS NOT NULL
GROUP BY ALL
