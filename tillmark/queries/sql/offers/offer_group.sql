-- The picked group and its depth.
SELECT customer_id, group_id, offer_discount_depth FROM picked_groups
