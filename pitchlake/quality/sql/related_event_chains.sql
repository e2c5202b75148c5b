-- uses: distinct_events
WITH RECURSIVE mentions AS (
    SELECT a.match_id, a.id AS a, b.id AS b
    FROM (SELECT match_id, id, unnest(related_events) AS related_id FROM distinct_events) AS a
    JOIN distinct_events AS b ON b.match_id = a.match_id AND b.id = related_id
), links AS (
    SELECT match_id, a, b FROM mentions UNION SELECT match_id, b, a FROM mentions
), reached(match_id, event_id, id) AS (
    SELECT match_id, id, id FROM distinct_events
    UNION
    SELECT reached.match_id, event_id, b FROM reached JOIN links ON links.match_id = reached.match_id AND a = id
)
SELECT match_id, event_id, first(id ORDER BY "index", id) AS chain_id, count(*) AS chain_size
FROM reached JOIN distinct_events USING (match_id, id)
GROUP BY ALL
