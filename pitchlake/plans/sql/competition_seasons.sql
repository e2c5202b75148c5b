SELECT competition_id::INT AS competition_id, season_id::INT AS season_id, competition_name, season_name,
       count(*) OVER (PARTITION BY competition_id) AS season_count,
       count(file_path) AS cached_files, count(file_path) = 0 AS is_due
FROM (SELECT DISTINCT * FROM season_catalog) AS s
LEFT JOIN (SELECT file_path FROM landed_files WHERE strlen(content) > 0)
    ON regexp_full_match(file_path, 'matches/' || competition_id || '/' || season_id || '(_\d+)?\.json')
GROUP BY s.competition_id, s.season_id, competition_name, season_name
