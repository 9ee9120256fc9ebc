-- The period's target with the picked group.
SELECT customer_id, required_check_measure, group_name, offer_discount_depth
FROM offer_group JOIN sku_groups USING (group_id) JOIN target_check_period USING (customer_id)
