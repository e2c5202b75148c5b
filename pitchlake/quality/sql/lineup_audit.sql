WITH squads AS (
    SELECT DISTINCT match_id::VARCHAR AS match_id, team_id, coalesce(lineup, []) AS lineup FROM raw_lineups
), clocks AS (
    SELECT match_id, team_id, spell."to" IS NULL AS is_open,
           [if(regexp_full_match(c, '\d{1,3}:[0-5]\d'), replace(c, ':', '')::INT, NULL)
            FOR c IN [spell."from", spell."to"]] AS clock
    FROM (SELECT *, unnest(flatten([m.positions FOR m IN lineup])) AS spell FROM squads)
)
SELECT match_id, team_id, len(lineup) AS entries,
       len([m FOR m IN lineup IF m.player_id IS NULL]) AS entries_without_id,
       entries - entries_without_id - len(list_distinct([m.player_id FOR m IN lineup])) AS repeated_entries,
       len(list_distinct([m.player_id FOR m IN lineup IF m.positions[1].start_reason = 'Starting XI'])) AS starters,
       found.*
FROM squads, LATERAL (
    SELECT count(*) AS spells,
           count(*) FILTER (clock[1] IS NULL OR (clock[2] IS NULL AND NOT is_open)) AS unreadable_spells,
           count(*) FILTER (clock[2] < clock[1]) AS reversed_spells
    FROM clocks
    WHERE clocks.match_id = squads.match_id AND clocks.team_id = squads.team_id
) AS found
