-- uses: linking_passes
WITH links AS (
    SELECT match_id, team_id, passer_id AS a, recipient_id AS b FROM linking_passes WHERE a != b
    UNION SELECT match_id, team_id, recipient_id, passer_id FROM linking_passes WHERE passer_id != recipient_id
), closed AS (
    SELECT match_id, team_id, one.a, count(*) AS triangles
    FROM links AS one
    JOIN links AS other USING (match_id, team_id, a)
    JOIN links AS base USING (match_id, team_id)
    WHERE base.a = one.b AND base.b = other.b AND base.a < base.b
    GROUP BY ALL
)
SELECT match_id, team_id, a AS player_id, partners, coalesce(triangles, 0) AS triangles,
       coalesce(triangles / (partners * (partners - 1) / 2), 0) AS clustering
FROM (SELECT match_id, team_id, a, count(*) AS partners FROM links GROUP BY ALL)
LEFT JOIN closed USING (match_id, team_id, a)
