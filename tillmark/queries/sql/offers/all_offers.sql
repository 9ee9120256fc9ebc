-- The three kinds of offer in one list.
SELECT
    'average_check' AS offer_type, customer_id, group_name AS item_name,
    required_check_measure AS target, offer_discount_depth
FROM offer_average_check
UNION ALL
SELECT 'visit_frequency', customer_id, group_name, required_transaction_count, offer_discount_depth
FROM offer_visit_frequency
UNION ALL
SELECT 'cross_sell', customer_id, sku_name, NULL, offer_discount_depth FROM offer_cross_sell
