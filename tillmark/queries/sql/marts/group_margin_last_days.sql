-- The margin since the midnight 90 days before the analysis date.
SELECT customer_id, group_id, sum(group_summ_paid - group_cost)::DECIMAL(27, 11) AS group_margin
FROM purchase_history
WHERE transaction_datetime >= (FROM analysis_time)::DATE - 90
GROUP BY ALL
