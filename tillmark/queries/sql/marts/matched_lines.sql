-- Lines with their receipt, customer and group.
SELECT * FROM receipt_lines JOIN card_visits USING (transaction_id) JOIN product_grid USING (sku_id)
