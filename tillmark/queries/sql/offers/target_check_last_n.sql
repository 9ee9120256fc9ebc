-- k times the average of the latest receipts, for every card holder.
SELECT customer_id, avg(k * transaction_summ) AS required_check_measure
FROM (SELECT DISTINCT customer_id FROM cards)
LEFT JOIN (FROM numbered_visits JOIN offer_terms ON recency <= latest_receipts) USING (customer_id)
GROUP BY customer_id
