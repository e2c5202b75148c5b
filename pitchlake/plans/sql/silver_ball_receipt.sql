-- uses: event_spine
SELECT * EXCLUDE (e), coalesce(e.ball_receipt.outcome.name, 'Complete') AS receipt_outcome_name,
       e.ball_receipt.outcome.name IS NULL AS is_receipt_complete
FROM event_spine
WHERE event_type = 'Ball Receipt*'
