-- uses: distinct_events
SELECT player.id AS passer_id, pass.recipient.id AS recipient_id, count(*) AS pass_count
FROM distinct_events
WHERE kind = 'Pass' AND pass.outcome.name IS NULL AND passer_id IS NOT NULL AND recipient_id IS NOT NULL
GROUP BY passer_id, recipient_id
QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()
