-- The table with the accepted deliveries appended.
SELECT * FROM product_grid
UNION ALL
SELECT id[1], text[2], id[3] FROM accepted_records WHERE table_name = 'product_grid'
