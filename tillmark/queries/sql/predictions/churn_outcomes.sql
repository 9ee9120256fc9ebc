-- Whether each earlier customer stayed away in the quarter.
SELECT customer_id, NOT bool_or(is_during) AS churned
FROM quarter_visits
GROUP BY customer_id
HAVING bool_or(is_before)
