-- The smallest non-zero discount rate.
SELECT customer_id, group_id, group_min_discount FROM periods
