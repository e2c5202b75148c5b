-- uses: sound_files
WITH named AS (
    SELECT *, regexp_full_match(file_path, '(events|lineups|three_sixty)/[0-9]+\.json') AS is_feed,
           is_feed OR regexp_full_match(file_path, 'matches/[0-9]+/[^/]+\.json') AS is_proper
    FROM landed_files
)
SELECT file_path, CASE WHEN is_proper THEN split_part(file_path, '/', 1) END AS feed,
       CASE WHEN is_feed THEN regexp_extract(file_path, '[0-9]+') END AS match_id, strlen(content) AS size_bytes,
       CASE WHEN NOT is_proper THEN 'misnamed' WHEN content = '' THEN 'empty' WHEN records IS NULL THEN 'malformed'
            WHEN len(records) = 0 THEN 'no_records' ELSE 'ok' END AS status,
       CASE WHEN is_proper THEN len(records) END AS record_count
FROM named LEFT JOIN sound_files USING (file_path)
