-- The entries of tracking frames that have a believable location.
-- uses: distinct_frames
SELECT match_id, event_id, slot, entry.location[1] AS x, entry.location[2] AS y,
       entry.teammate IS TRUE AS teammate, entry.actor IS TRUE AS actor, entry.keeper IS TRUE AS keeper
FROM (
    SELECT match_id, event_id, unnest(freeze_frame) AS entry, generate_subscripts(freeze_frame, 1) AS slot
    FROM distinct_frames
)
WHERE x BETWEEN -5 AND 125 AND y BETWEEN -5 AND 85
