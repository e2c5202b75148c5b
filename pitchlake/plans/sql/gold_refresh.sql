-- uses: current_events
WITH marked AS (
    SELECT *, kind = 'Pass' AND pass_outcome IS NULL AS is_complete,
           is_complete AND player.id IS NOT NULL AND recipient_id IS NOT NULL AS is_link
    FROM current_events
    WHERE team.id IS NOT NULL
)
SELECT match_id, team.id AS team_id,
       count(*) FILTER (kind = 'Pass') AS passes, count(*) FILTER (is_complete) AS completed_passes,
       count(*) FILTER (kind = 'Shot') AS shots, count(*) FILTER (kind = 'Shot' AND shot_outcome = 'Goal') AS goals,
       count(DISTINCT (player.id, recipient_id)) FILTER (is_link) AS network_edges,
       coalesce(len(list_distinct(flatten(list([player.id, recipient_id]) FILTER (is_link)))), 0) AS network_players
FROM marked
GROUP BY ALL
