-- Every price row, at the primary store, of every product in a customer's steady groups.
WITH favourites AS (
    SELECT * FROM tested_groups
    WHERE active AND 10 * deviation < (10 * max_stability)::HUGEINT * deviation_unit
    QUALIFY n_groups >= row_number() OVER (
        PARTITION BY customer_id ORDER BY group_affinity_index DESC, group_id
    )
)
SELECT
    customer_id, sku_id, sku_name, group_id, customer_primary_store, offer_discount_depth,
    max_sku_share,
    (sku_retail_price - sku_purchase_price)::DECIMAL(18, 2) AS unit_margin,
    CASE
        WHEN sku_retail_price > 0 THEN margin_share * unit_margin >= depth * sku_retail_price
        WHEN sku_retail_price < 0 THEN margin_share * unit_margin <= depth * sku_retail_price
    END AS pays
FROM favourites
JOIN customer_primary_store USING (customer_id)
JOIN product_grid USING (group_id)
JOIN store_prices USING (sku_id)
WHERE transaction_store_id = customer_primary_store
