-- Every download attempt with its outcome.
SELECT *, CASE WHEN NOT force_refresh AND existing_bytes > 0 THEN 'skipped'
               WHEN error_text IS NULL AND http_status = 200 THEN 'saved'
               WHEN error_text IS NULL AND http_status = 404 THEN 'not_found'
               ELSE 'error' END AS status
FROM fetch_log
