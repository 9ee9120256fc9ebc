-- k times the average receipt of the period.
SELECT customer_id, avg(k * transaction_summ) AS required_check_measure
FROM card_visits JOIN offer_terms ON true
WHERE transaction_datetime BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-12-28'
GROUP BY customer_id
