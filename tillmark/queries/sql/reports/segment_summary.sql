-- The cube of the three classes.
SELECT
    coalesce(customer_average_check_segment, 'All') AS check_segment,
    coalesce(customer_frequency_segment, 'All') AS frequency_segment,
    coalesce(churn, 'All') AS churn_segment,
    count(*) AS customers,
    sum(receipt_count)::BIGINT AS receipt_count,
    coalesce(sum(total_summ), 0)::DECIMAL(18, 2) AS total_summ,
    coalesce(sum(margin), 0)::DECIMAL(27, 11) AS total_margin
FROM (SELECT *, coalesce(customer_churn_rate_segment, 'Unknown') AS churn FROM customer_segment)
JOIN customer_totals USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(group_margin) AS margin FROM groups GROUP BY ALL
) USING (customer_id)
GROUP BY CUBE (customer_average_check_segment, customer_frequency_segment, churn)
HAVING count(*) > 0
