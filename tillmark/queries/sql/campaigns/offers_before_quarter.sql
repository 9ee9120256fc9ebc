-- Average-receipt offers as they would have been made when the last quarter began.
-- let receipts = receipts_before_quarter
-- let analysis_dates = quarter_start
SELECT
    customer_id, group_id, offer_discount_depth,
    sum(1.15 * transaction_summ) AS raised_total,
    count(transaction_summ) AS summed
FROM offer_group JOIN sku_groups USING (group_id) JOIN numbered_visits USING (customer_id)
WHERE recency <= 10
GROUP BY ALL
