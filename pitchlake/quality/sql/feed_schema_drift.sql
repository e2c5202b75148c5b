-- uses: sound_files
WITH visited AS (
    SELECT file_path, modified_at, split_part(file_path, '/', 1) AS feed,
           replace(regexp_replace(node.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path,
           CASE WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN node.type = 'VARCHAR' THEN 'string' ELSE lower(node.type) END AS json_type
    FROM (SELECT file_path, modified_at, unnest(records) AS record FROM sound_files), json_tree(record) AS node
    WHERE file_path LIKE '%.json' AND node.fullkey != '$'
)
SELECT feed, field_path, json_type, count(*) AS value_count, count(DISTINCT file_path) AS file_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       count(nullif(json_type, 'null')) OVER (PARTITION BY feed, field_path) > 1 AS has_collision
FROM visited
GROUP BY feed, field_path, json_type
