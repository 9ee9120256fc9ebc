-- The group and day of every line that has both.
SELECT group_id, transaction_datetime::DATE AS sold_on
FROM receipt_lines JOIN receipts USING (transaction_id) JOIN product_grid USING (sku_id)
WHERE group_id IS NOT NULL AND sold_on IS NOT NULL
