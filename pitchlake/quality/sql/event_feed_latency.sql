-- uses: distinct_events, latest_matches
WITH timed AS (
    SELECT match_id, period, epoch_us(received_at) AS received,
           CASE WHEN regexp_full_match("timestamp", clock_format) THEN epoch_us(try_cast("timestamp" AS TIME))
           END AS elapsed,
           CASE WHEN regexp_full_match(kick_off, clock_format) THEN epoch_us(match_date + try_cast(kick_off AS TIME))
           END AS began
    FROM distinct_events LEFT JOIN latest_matches USING (match_id),
         (SELECT '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}' AS clock_format)
), delayed AS (
    SELECT *, received - began - elapsed - CASE period
        WHEN 1 THEN 0 WHEN 2 THEN max(elapsed) FILTER (period = 1) OVER (PARTITION BY match_id) + 900000000 END AS delay
    FROM timed
), listed AS (
    SELECT match_id, began, count(*) AS event_count, count(delay) AS n, list(delay / 1e6 ORDER BY delay) AS delays
    FROM delayed
    GROUP BY ALL
)
SELECT match_id, make_timestamptz(began) AS kick_off_at, event_count, n AS measured_events,
       delays[(n + 1) // 2] AS p50_delay, delays[(99 * n + 99) // 100] AS p99_delay, delays[n] AS max_delay
FROM listed
