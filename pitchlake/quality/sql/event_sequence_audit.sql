-- uses: distinct_events
WITH compared AS (
    SELECT match_id, "index", count(*) OVER (PARTITION BY match_id, "index") AS holders,
           [period, "minute", "second"] < lag([period, "minute", "second"]) OVER play AS is_reversal,
           received_at > min(received_at) OVER (play ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_late
    FROM distinct_events
    WINDOW play AS (PARTITION BY match_id ORDER BY "index", id)
)
SELECT match_id, row_count, count(*) AS event_count,
       count(DISTINCT "index") FILTER (holders > 1) AS repeated_indexes,
       greatest(max("index"), 0) - count(DISTINCT "index") FILTER ("index" >= 1) AS missing_indexes,
       count(*) FILTER (is_reversal) AS clock_reversals, count(*) FILTER (is_late) AS late_events
FROM compared
JOIN (SELECT match_id::VARCHAR AS match_id, count(*) AS row_count FROM raw_events GROUP BY ALL) USING (match_id)
GROUP BY ALL
