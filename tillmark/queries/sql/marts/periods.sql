-- When and how often each customer buys each group.
SELECT
    customer_id, group_id,
    first_at AS first_group_purchase_date,
    last_at AS last_group_purchase_date,
    lines AS group_purchase,
    IF(lines = 1, 1, (epoch(last_at - first_at) + 1) / (86400 * lines)) AS group_frequency,
    coalesce(min_discount, 0) AS group_min_discount
FROM pair_lines
