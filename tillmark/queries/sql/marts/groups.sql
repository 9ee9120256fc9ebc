-- The groups mart.
SELECT
    customer_id, group_id, group_affinity_index,
    overdue / spread AS group_churn_rate,
    group_stability_index,
    margin::DECIMAL(27, 11) AS group_margin,
    discounted / n AS group_discount_share,
    min_discount AS group_minimum_discount,
    paid / nullif(list_value, 0) AS group_average_discount
FROM group_measures
