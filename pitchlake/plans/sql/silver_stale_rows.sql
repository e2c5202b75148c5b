-- uses: distinct_events, last_corrections, typed_tables
SELECT match_id, id AS event_id, was.table_name AS stale_table, e.kind AS old_type, c."type".name AS new_type,
       now.table_name AS new_table, correction_id
FROM distinct_events AS e
JOIN last_corrections AS c USING (match_id, id)
JOIN typed_tables AS was ON was.kind = e.kind
LEFT JOIN typed_tables AS now ON now.kind = c."type".name
WHERE was.table_name IS DISTINCT FROM now.table_name
