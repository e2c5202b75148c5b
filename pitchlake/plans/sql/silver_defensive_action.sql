-- uses: event_spine, typed_tables
SELECT * EXCLUDE (e), e.duel.outcome.name AS duel_outcome_name,
       e.interception.outcome.name AS interception_outcome_name,
       e.clearance.aerial_won IS TRUE AS clearance_aerial_won, e.block.deflection IS TRUE AS block_deflection,
       e.fifty_fifty.outcome.name AS fifty_fifty_outcome_name,
       e.foul_committed.advantage IS TRUE AS foul_committed_advantage,
       e.foul_committed.card.name AS foul_committed_card_name
FROM event_spine
WHERE event_type IN (SELECT kind FROM typed_tables WHERE table_name = 'silver_defensive_action')
