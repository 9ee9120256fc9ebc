-- The table with the accepted deliveries appended.
SELECT * FROM store_prices
UNION ALL
SELECT id[1], id[2], money[3], money[4] FROM accepted_records WHERE table_name = 'store_prices'
