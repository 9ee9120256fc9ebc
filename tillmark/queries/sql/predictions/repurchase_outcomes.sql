-- Whether each group that a customer bought earlier was bought again in the quarter.
SELECT customer_id, group_id, bool_or(is_during) AS bought_again
FROM quarter_purchases
WHERE group_id IS NOT NULL
GROUP BY customer_id, group_id
HAVING bool_or(is_before)
