-- The candidate with the largest unit margin.
SELECT customer_id, sku_id, group_id, customer_primary_store, unit_margin
FROM shelf_candidates
JOIN (SELECT group_id, count(*) AS skus FROM product_grid GROUP BY ALL) USING (group_id)
WHERE 100 <= max_sku_share * skus
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY unit_margin DESC NULLS FIRST, sku_id
)
