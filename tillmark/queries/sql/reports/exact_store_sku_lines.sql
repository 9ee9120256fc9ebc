-- The lines of every product in every store, beside all lines of the store.
SELECT
    transaction_store_id, sku_id,
    count(*) AS line_count,
    sum(line_count) OVER (PARTITION BY transaction_store_id) AS store_lines
FROM receipt_lines JOIN receipts USING (transaction_id)
WHERE sku_id IS NOT NULL AND transaction_store_id IS NOT NULL
GROUP BY transaction_store_id, sku_id
