-- Receipts and distinct customers per store and month, with all subtotals.
SELECT
    transaction_store_id,
    date_trunc('month', transaction_datetime)::DATE AS month_start,
    count(*) AS receipt_count,
    count(DISTINCT customer_id) AS customers
FROM located_visits
GROUP BY CUBE (transaction_store_id, month_start)
