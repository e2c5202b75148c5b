-- uses: distinct_events
SELECT DISTINCT a.match_id, a.id AS event_id, related_id,
       CASE WHEN a.id = related_id THEN 'self' WHEN b.id IS NULL THEN 'dangling'
            WHEN list_contains(b.related_events, a.id) THEN 'mutual' ELSE 'one_way' END AS link_status,
       a.kind AS event_type, b.kind AS related_type, b."index" - a."index" AS index_gap
FROM (SELECT match_id, id, kind, "index", unnest(related_events) AS related_id FROM distinct_events) AS a
LEFT JOIN distinct_events AS b ON b.match_id = a.match_id AND b.id = related_id
WHERE related_id IS NOT NULL
