-- A product's share of its group, by the catalogue and by receipts.
WITH per_sku AS (
    SELECT customer_id, sku_id, group_id, count(DISTINCT transaction_id) AS sku_receipts
    FROM matched_lines
    GROUP BY ALL
)
SELECT
    customer_id, sku_id, group_id,
    1 / skus AS catalogue_share,
    sku_receipts / receipts AS purchase_share
FROM per_sku
JOIN pair_lines USING (customer_id, group_id)
JOIN (SELECT group_id, count(*) AS skus FROM product_grid GROUP BY ALL) USING (group_id)
