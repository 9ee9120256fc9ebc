-- The one store of the last three receipts, or 0.
SELECT customer_id, IF(count(*) = 1, min(transaction_store_id), 0) AS recent_store
FROM (SELECT DISTINCT customer_id, transaction_store_id FROM numbered_visits WHERE recency <= 3)
GROUP BY customer_id
