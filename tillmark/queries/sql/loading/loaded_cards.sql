-- The table with the accepted deliveries appended.
SELECT * FROM cards
UNION ALL
SELECT id[1], id[2] FROM accepted_records WHERE table_name = 'cards'
