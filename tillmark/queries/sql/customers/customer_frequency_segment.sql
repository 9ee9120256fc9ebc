-- Frequency classes by the cumulative share of the days per visit.
SELECT
    customer_id,
    span / receipt_count / 86400e6 AS customer_frequency,
    cume_dist() OVER (ORDER BY span / receipt_count NULLS LAST) AS cumulative_share,
    CASE
        WHEN cumulative_share <= 0.1 THEN 'Often'
        WHEN cumulative_share >= 0.67 THEN 'Rarely'
        ELSE 'Occasionally'
    END AS customer_frequency_segment
FROM customer_totals
