-- uses: distinct_frames
WITH measured AS (
    SELECT *, CASE WHEN len(v) >= 6 AND len(v) % 2 = 0 AND list_count(v) = len(v) THEN
        abs(list_sum([v[n] * ring[n + 3] - ring[n + 2] * v[n + 1] FOR n IN range(1, len(v), 2)])) / 2
    END AS area
    FROM (SELECT *, visible_area AS v, visible_area || visible_area[1:2] AS ring FROM distinct_frames)
)
SELECT match_id, count(*) AS frame_count, count(area) AS usable_frames, avg(area) AS mean_area,
       min(area) AS min_area, max(area) AS max_area, avg(coalesce(len(freeze_frame), 0)) AS mean_players
FROM measured
GROUP BY ALL
