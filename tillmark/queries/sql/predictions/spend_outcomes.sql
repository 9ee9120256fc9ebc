-- What each earlier customer spent in the quarter.
SELECT customer_id, coalesce(sum(transaction_summ) FILTER (is_during), 0) AS actual_summ
FROM quarter_visits
GROUP BY customer_id
HAVING bool_or(is_before)
