-- The last usable record of each store and SKU in place of its stored rows.
WITH winners AS (
    SELECT
        id[1] AS transaction_store_id, id[2] AS sku_id,
        money[3] AS sku_purchase_price, money[4] AS sku_retail_price
    FROM ok_records
    WHERE table_name = 'store_prices'
        AND id[1] IS NOT NULL
        AND id[2] IN (SELECT sku_id FROM product_grid)
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id[1], id[2])
)
SELECT *, 'replaced' AS change_kind
FROM winners SEMI JOIN store_prices USING (transaction_store_id, sku_id)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN store_prices USING (transaction_store_id, sku_id)
UNION ALL
SELECT *, 'kept' FROM store_prices ANTI JOIN winners USING (transaction_store_id, sku_id)
