-- The landed files that are exactly one JSON array of objects, with their records.
SELECT file_path, modified_at, records
FROM (
    SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS records
    FROM (SELECT *, try_cast(content AS JSON) AS parsed FROM landed_files)
)
WHERE len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0
