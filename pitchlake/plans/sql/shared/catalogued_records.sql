-- The match records in the sound files of catalogued seasons.
-- uses: sound_files
SELECT competition_id::INT AS competition_id, season_id, unnest(records) ->> 'match_id' AS match_id
FROM (SELECT DISTINCT competition_id, season_id FROM season_catalog)
JOIN sound_files ON regexp_full_match(file_path, 'matches/' || competition_id || '/' || season_id || '(_\d+)?\.json')
