-- Every base table row as a list of its cells, with its text, its money and its time.
SELECT
    'personal_information' AS table_name,
    [
        customer_id::TEXT, customer_name, customer_surname, customer_primary_email,
        customer_primary_phone
    ] AS cells,
    concat(customer_name, customer_surname, customer_primary_email, customer_primary_phone) AS text,
    NULL::DECIMAL(18, 2) AS money,
    NULL::TIMESTAMP AS time
FROM personal_information
UNION ALL
SELECT 'sku_groups', [group_id::TEXT, group_name], group_name, NULL, NULL FROM sku_groups
UNION ALL
SELECT 'cards', [customer_card_id::TEXT, customer_id::TEXT], NULL, NULL, NULL FROM cards
UNION ALL
SELECT 'product_grid', [sku_id::TEXT, sku_name, group_id::TEXT], sku_name, NULL, NULL
FROM product_grid
UNION ALL
SELECT
    'store_prices', [transaction_store_id, sku_id, sku_purchase_price, sku_retail_price]::TEXT[],
    NULL, list_sum([sku_purchase_price, sku_retail_price]), NULL
FROM store_prices
UNION ALL
SELECT
    'receipts',
    [transaction_id, customer_card_id, transaction_summ, transaction_store_id]::TEXT[]
        || [transaction_datetime::TEXT],
    NULL, transaction_summ, transaction_datetime
FROM receipts
UNION ALL
SELECT
    'receipt_lines',
    [transaction_id, sku_id, sku_amount, sku_summ, sku_summ_paid, sku_discount]::TEXT[],
    NULL, list_sum([sku_summ, sku_summ_paid, sku_discount]), NULL
FROM receipt_lines
UNION ALL
SELECT 'analysis_dates', [analysis_formation::TEXT], NULL, NULL, analysis_formation
FROM analysis_dates
