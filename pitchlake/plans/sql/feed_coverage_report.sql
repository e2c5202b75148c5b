-- uses: fetch_attempts
SELECT run_id, feed, count(*) AS attempts,
       count(*) FILTER (status = 'saved') AS saved, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'not_found') AS not_found, count(*) FILTER (status = 'error') AS errors
FROM fetch_attempts
GROUP BY run_id, ROLLUP (feed)
