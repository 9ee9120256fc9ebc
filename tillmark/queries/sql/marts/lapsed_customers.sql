-- Registered customers whose latest dated receipt is over 365 days before the analysis time.
SELECT customer_id
FROM card_visits JOIN personal_information USING (customer_id)
GROUP BY customer_id
HAVING max(transaction_datetime) < (FROM analysis_time) - INTERVAL 365 DAY
