-- The whole last day counts, and groups are judged by receipts.
-- let group_measures = group_measures_corrected
SELECT
    customer_id, avg(1.15 * transaction_summ) AS required_check_measure,
    group_name, offer_discount_depth
FROM offer_group JOIN sku_groups USING (group_id) JOIN card_visits USING (customer_id)
WHERE transaction_datetime::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-12-28'
GROUP BY ALL
