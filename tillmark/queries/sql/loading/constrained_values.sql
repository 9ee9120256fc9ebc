-- Every value, stored or in a well-formed record, once per constraint on its column.
WITH kept AS (
    SELECT 'personal_information' AS table_name, 'customer_id' AS column_name, customer_id AS id
    FROM personal_information
    UNION ALL
    SELECT 'personal_information', 'customer_name', len(customer_name) FROM personal_information
    UNION ALL SELECT 'sku_groups', 'group_id', group_id FROM sku_groups
    UNION ALL SELECT 'cards', 'customer_card_id', customer_card_id FROM cards
    UNION ALL SELECT 'cards', 'customer_id', customer_id FROM cards
    UNION ALL SELECT 'product_grid', 'sku_id', sku_id FROM product_grid
    UNION ALL SELECT 'product_grid', 'group_id', group_id FROM product_grid
    UNION ALL SELECT 'store_prices', 'transaction_store_id', transaction_store_id FROM store_prices
    UNION ALL SELECT 'store_prices', 'sku_id', sku_id FROM store_prices
    UNION ALL SELECT 'receipts', 'transaction_id', transaction_id FROM receipts
    UNION ALL SELECT 'receipts', 'customer_card_id', customer_card_id FROM receipts
    UNION ALL SELECT 'receipt_lines', 'transaction_id', transaction_id FROM receipt_lines
    UNION ALL SELECT 'receipt_lines', 'sku_id', sku_id FROM receipt_lines
)
SELECT *
FROM (
    SELECT *, id IS NULL AS missing FROM kept
    UNION ALL BY NAME
    SELECT table_name, column_name, id, text IS NULL AS missing, record_id, delivery_id
    FROM ok_fields
)
JOIN declared_constraints USING (table_name, column_name)
