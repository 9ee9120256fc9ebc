-- The table with the accepted deliveries appended.
SELECT * FROM receipts
UNION ALL
SELECT id[1], id[2], money[3], time[4], id[5] FROM accepted_records WHERE table_name = 'receipts'
