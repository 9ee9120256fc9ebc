-- The products that customers bought before, during and after the quarter.
SELECT DISTINCT customer_id, sku_id, group_id, is_before, is_during
FROM receipt_lines JOIN quarter_visits USING (transaction_id) JOIN product_grid USING (sku_id)
