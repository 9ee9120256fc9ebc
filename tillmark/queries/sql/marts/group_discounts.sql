-- The discount measures of the groups mart.
SELECT customer_id, group_id, group_discount_share, group_minimum_discount, group_average_discount
FROM groups
