-- The picks under each combination.
-- let offer_terms = swept_terms
SELECT
    max_churn, max_discount_share, margin_share,
    count(customer_id) AS customers,
    count(DISTINCT group_id) AS groups_offered,
    avg(offer_discount_depth) AS mean_depth
FROM offer_terms LEFT JOIN picked_groups USING (max_churn, max_discount_share, margin_share)
GROUP BY ALL
