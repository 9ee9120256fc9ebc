-- The rollup of the history by store, month and group.
SELECT
    CASE grouping(transaction_store_id, month_start, group_id)
        WHEN 0 THEN 'store_month_group' WHEN 1 THEN 'store_month' WHEN 3 THEN 'store' ELSE 'chain'
    END AS report_level,
    transaction_store_id, month_start, group_id,
    count(DISTINCT transaction_id) AS receipt_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(group_summ_paid), 0)::DECIMAL(18, 2) AS total_paid,
    coalesce(sum(group_summ_paid - group_cost), 0)::DECIMAL(27, 11) AS total_margin
FROM (SELECT *, date_trunc('month', transaction_datetime)::DATE AS month_start FROM receipts)
JOIN purchase_history USING (transaction_id)
GROUP BY ROLLUP (transaction_store_id, month_start, group_id)
HAVING count(*) > 0
