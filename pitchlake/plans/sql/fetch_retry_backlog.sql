-- uses: fetch_attempts
WITH history AS (
    SELECT *, row_number() OVER newest_first AS age, bool_and(status = 'error') OVER newest_first AS in_last_run,
           bool_or(status = 'saved') OVER (PARTITION BY match_id, feed) AS ever_saved
    FROM fetch_attempts
    WHERE status != 'skipped'
    WINDOW newest_first AS (PARTITION BY match_id, feed ORDER BY attempted_at DESC, attempt_id DESC)
)
SELECT match_id::VARCHAR AS match_id, feed, count(*) AS failures, min(attempted_at) AS failing_since,
       max(http_status) FILTER (age = 1) AS last_http_status, max(error_text) FILTER (age = 1) AS last_error_text,
       ever_saved
FROM history
WHERE in_last_run
GROUP BY ALL
