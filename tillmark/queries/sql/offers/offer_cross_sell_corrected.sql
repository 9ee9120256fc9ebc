-- Products in more than a fifth of the customer's receipts with the group are no candidates.
-- let group_measures = group_measures_corrected
WITH picked AS (
    SELECT customer_id, sku_id
    FROM shelf_candidates LEFT JOIN sku_share USING (customer_id, sku_id)
    WHERE coalesce(purchase_share, 0) <= 1 / 5
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY unit_margin DESC NULLS FIRST, sku_id
    )
)
SELECT DISTINCT customer_id, sku_id, sku_name, offer_discount_depth
FROM shelf_candidates JOIN picked USING (customer_id, sku_id)
WHERE pays
