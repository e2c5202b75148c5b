-- uses: linking_passes
SELECT match_id, team_id, player_id,
       count(*) FILTER (passer_id = player_id) AS passes_made,
       count(*) FILTER (recipient_id = player_id) AS passes_received,
       count(DISTINCT nullif(if(passer_id = player_id, recipient_id, passer_id), player_id)) AS degree,
       avg(x) FILTER (passer_id = player_id) AS mean_x, avg(y) FILTER (passer_id = player_id) AS mean_y
FROM (SELECT *, unnest(list_distinct([passer_id, recipient_id])) AS player_id FROM linking_passes)
GROUP BY ALL
