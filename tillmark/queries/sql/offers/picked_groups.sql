-- Every customer's best-liked qualifying group, under each set of thresholds.
SELECT * FROM tested_groups
WHERE qualifies
QUALIFY 1 = row_number() OVER (
    PARTITION BY max_churn, max_discount_share, margin_share, customer_id
    ORDER BY group_affinity_index DESC, group_id
)
