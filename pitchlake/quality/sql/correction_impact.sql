-- uses: distinct_events, last_corrections
WITH changes AS (
    SELECT match_id, (epoch_us(c.received_at) - epoch_us(e.received_at)) / 3.6e9 AS hours,
           unnest(if(e.received_at IS NULL, ['new_event'], [
               if(c."type".name IS DISTINCT FROM e.kind, 'type', NULL),
               if([c.team.id, c.player.id] IS DISTINCT FROM [e.team.id, e.player.id], 'actor', NULL),
               if([c."index", c.period, c."minute", c."second"] != [e."index", e.period, e."minute", e."second"],
                  'moment', NULL),
               if([c.possession, c.possession_team.id] IS DISTINCT FROM [e.possession, e.possession_team.id],
                  'possession', NULL),
               if(c.location IS DISTINCT FROM e.location, 'start_point', NULL),
               if([c.pass.end_location, c.carry.end_location, c.shot.end_location] IS DISTINCT FROM
                  [e.pass.end_location, e.carry.end_location, e.shot.end_location], 'end_point', NULL),
               if([c.pass.outcome.name, c.ball_receipt.outcome.name, c.shot.outcome.name] IS DISTINCT FROM
                  [e.pass.outcome.name, e.ball_receipt.outcome.name, e.shot.outcome.name]
                  OR c.pass.recipient.id IS DISTINCT FROM e.pass.recipient.id, 'outcome', NULL),
               if(c.shot.xg IS DISTINCT FROM e.shot.xg, 'xg', NULL)
           ])) AS aspect
    FROM last_corrections AS c LEFT JOIN distinct_events AS e USING (match_id, id)
)
SELECT aspect, count(*) AS event_count, count(DISTINCT match_id) AS match_count,
       avg(hours) AS mean_delay_hours, max(hours) AS max_delay_hours
FROM changes
WHERE aspect IS NOT NULL
GROUP BY aspect
