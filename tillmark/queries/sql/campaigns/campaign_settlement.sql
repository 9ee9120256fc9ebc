-- The receipt that meets each sent offer, and the reward on the offered goods from there on.
WITH sent AS (
    SELECT DISTINCT * FROM campaign_offers WHERE arm = 'offer'
), during AS (
    SELECT
        sent.*, transaction_id, transaction_summ,
        row_number() OVER (
            PARTITION BY offer_id ORDER BY transaction_datetime, transaction_id) AS place
    FROM sent JOIN card_visits USING (customer_id)
    WHERE transaction_datetime >= start_date AND transaction_datetime < end_date
), met AS (
    SELECT offer_id, min(place) AS met_place, arg_min(transaction_id, place) AS met_transaction_id
    FROM during
    WHERE offer_type = 'average_check' AND transaction_summ >= target
        OR offer_type = 'visit_frequency' AND place >= target
        OR offer_type = 'cross_sell' AND EXISTS (
            FROM receipt_lines AS line
            WHERE line.transaction_id = during.transaction_id AND line.sku_id = during.sku_id)
    GROUP BY offer_id
), rewarded AS (
    SELECT offer_id, sum(sku_summ) AS total
    FROM during
    JOIN met USING (offer_id)
    JOIN receipt_lines AS line USING (transaction_id)
    LEFT JOIN product_grid AS product ON product.sku_id = line.sku_id
    WHERE place >= met_place AND IF(
        offer_type = 'cross_sell', line.sku_id = during.sku_id, product.group_id = during.group_id)
    GROUP BY offer_id
)
SELECT
    offer_id, campaign_id, customer_id, met_transaction_id,
    coalesce(total, 0)::DECIMAL(18, 2) AS rewarded_summ,
    IF(total > 0 AND offer_discount_depth > 0, round(total * offer_discount_depth * 0.01, 2), 0)
        ::DECIMAL(18, 2) AS reward
FROM sent LEFT JOIN met USING (offer_id) LEFT JOIN rewarded USING (offer_id)
