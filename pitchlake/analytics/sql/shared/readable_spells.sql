-- The position spells whose clocks can be read, in seconds. An open spell has no stop.
-- uses: squad_entries
SELECT *, try(60 * split_part("from", ':', 1)::BIGINT + split_part("from", ':', 2)::BIGINT) AS start,
       try(60 * split_part("to", ':', 1)::BIGINT + split_part("to", ':', 2)::BIGINT) AS stop
FROM (SELECT match_id, player_id, team_id AS listed_by, unnest(positions, recursive := true) FROM squad_entries)
WHERE regexp_full_match("from", '\d{1,3}:[0-5]\d') AND regexp_full_match("to", '\d{1,3}:[0-5]\d') IS NOT FALSE
