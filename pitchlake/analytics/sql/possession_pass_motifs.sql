-- uses: distinct_events
WITH numbered AS (
    SELECT match_id, possession, team.id AS team_id, player.id AS passer, pass.recipient.id AS recipient,
           row_number() OVER (PARTITION BY match_id, possession ORDER BY "index", id) AS n
    FROM distinct_events
    WHERE kind = 'Pass'
    QUALIFY pass.outcome.name IS NULL AND passer != recipient
), chains AS (
    SELECT team_id, [a.passer, b.passer, c.passer, c.recipient] AS players
    FROM numbered AS a
    JOIN numbered AS b USING (match_id, possession, team_id)
    JOIN numbered AS c USING (match_id, possession, team_id)
    WHERE b.n = a.n + 1 AND c.n = a.n + 2 AND b.passer = a.recipient AND c.passer = b.recipient
), lettered AS (
    SELECT team_id, array_to_string(['ABCD'[list_position(newcomers, p)] FOR p IN players], '') AS motif
    FROM (SELECT *, list_filter(players, lambda p, n: list_position(players, p) = n) AS newcomers FROM chains)
)
SELECT team_id, motif, count(*) AS chain_count, count(*) / sum(count(*)) OVER (PARTITION BY team_id) AS "share"
FROM lettered
GROUP BY team_id, motif
