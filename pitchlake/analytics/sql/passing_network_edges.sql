-- uses: linking_passes
SELECT match_id, team_id, passer_id, recipient_id, count(*) AS pass_count FROM linking_passes GROUP BY ALL
