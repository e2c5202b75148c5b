-- uses: distinct_events, typed_tables
SELECT *, event_count / sum(event_count) OVER (PARTITION BY team_id, "action") AS "share"
FROM (
    SELECT team.id AS team_id, split_part(table_name, '_', 2) AS "action",
           least(greatest(floor(x / 20), 0), 5)::INT AS zone_x, least(greatest(floor(y / 20), 0), 3)::INT AS zone_y,
           count(*) AS event_count
    FROM distinct_events JOIN typed_tables USING (kind)
    WHERE kind != 'Ball Receipt*' AND team.id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
)
