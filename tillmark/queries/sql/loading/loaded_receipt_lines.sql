-- The table with the accepted deliveries appended.
SELECT * FROM receipt_lines
UNION ALL
SELECT id[1], id[2], quantity[3], money[4], money[5], money[6]
FROM accepted_records
WHERE table_name = 'receipt_lines'
