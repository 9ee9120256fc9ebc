-- The visit target for the exchanged dates, with the picked group.
SELECT
    customer_id,
    TIMESTAMP '2025-02-03' AS start_date,
    TIMESTAMP '2025-01-06' AS end_date,
    try_cast(added_visits - by_seconds AS BIGINT) AS required_transaction_count,
    group_name, offer_discount_depth
FROM offer_group JOIN sku_groups USING (group_id) JOIN usual_visits USING (customer_id)
