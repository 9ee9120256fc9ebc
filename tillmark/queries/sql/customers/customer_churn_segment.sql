-- Churn classes by the time since the last visit over the time per visit.
WITH away AS (
    SELECT *, (epoch_us((FROM analysis_time)) - epoch_us(last_visit))::HUGEINT AS idle
    FROM customer_totals
    WHERE customer_id IS NOT NULL
)
SELECT
    customer_id,
    idle / 86400e6 AS customer_inactive_period,
    idle / nullif(span / receipt_count, 0) AS customer_churn_rate,
    CASE
        WHEN customer_churn_rate IS NULL THEN NULL
        WHEN idle * receipt_count <= 2 * span THEN 'Low'
        WHEN idle * receipt_count <= 5 * span THEN 'Medium'
        ELSE 'High'
    END AS customer_churn_rate_segment
FROM away
