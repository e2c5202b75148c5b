-- The silver table of each event type that has one.
SELECT * FROM (VALUES
    ('Pass', 'silver_pass'),
    ('Ball Receipt*', 'silver_ball_receipt'),
    ('Shot', 'silver_shot'),
    ('Carry', 'silver_carry')
) AS t(kind, table_name)
UNION ALL
SELECT unnest(['50/50', 'Block', 'Clearance', 'Duel', 'Foul Committed', 'Interception', 'Pressure']),
       'silver_defensive_action'
