-- uses: catalogued_records
SELECT competition_id, match_id, count(*) AS record_count, count(DISTINCT season_id) AS season_count
FROM catalogued_records
WHERE match_id IS NOT NULL
GROUP BY ALL
