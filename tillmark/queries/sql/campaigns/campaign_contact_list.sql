-- Every customer's preferred offer with a real discount, and how to reach them.
WITH offers AS (
    SELECT
        1 AS preference, 'cross_sell' AS offer_type, customer_id, sku_name AS item_name,
        offer_discount_depth
    FROM offer_cross_sell
    UNION ALL
    SELECT 2, 'average_check', customer_id, group_name, offer_discount_depth
    FROM offer_average_check
    UNION ALL
    SELECT 3, 'visit_frequency', customer_id, group_name, offer_discount_depth
    FROM offer_visit_frequency_corrected
)
SELECT
    customer_id, offer_type, item_name, offer_discount_depth,
    CASE WHEN email LIKE '%@%' THEN 'email' WHEN phone != '' THEN 'phone' ELSE 'till' END AS channel,
    CASE channel WHEN 'email' THEN email WHEN 'phone' THEN phone END AS address
FROM offers JOIN canonical_contacts USING (customer_id)
WHERE offer_discount_depth > 0
QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY preference)
