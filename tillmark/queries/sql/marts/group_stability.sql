-- One measure of the groups mart.
SELECT customer_id, group_id, group_stability_index FROM groups
