-- Spend classes by the cumulative share of the average receipt.
SELECT
    customer_id,
    average_cents / 100 AS customer_average_check,
    cume_dist() OVER (ORDER BY average_cents NULLS LAST) AS cumulative_share,
    CASE
        WHEN cumulative_share >= 0.9 THEN 'High'
        WHEN cumulative_share <= 0.67 THEN 'Low'
        ELSE 'Medium'
    END AS customer_average_check_segment
FROM customer_totals
