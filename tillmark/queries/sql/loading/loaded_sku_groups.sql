-- The table with the accepted deliveries appended.
SELECT * FROM sku_groups
UNION ALL
SELECT id[1], text[2] FROM accepted_records WHERE table_name = 'sku_groups'
