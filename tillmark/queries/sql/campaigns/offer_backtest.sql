-- Those offers against the receipts of the quarter.
WITH later AS (
    SELECT customer_id, transaction_id, transaction_summ, transaction_datetime, list(group_id) AS had
    FROM card_visits
    LEFT JOIN receipt_lines USING (transaction_id)
    LEFT JOIN product_grid USING (sku_id)
    WHERE transaction_datetime >= '2024-10-01' AND transaction_datetime < '2025-01-01'
    GROUP BY ALL
), judged AS (
    SELECT *, transaction_summ * summed >= raised_total AND list_contains(had, group_id) AS met
    FROM offers_before_quarter LEFT JOIN later USING (customer_id)
)
SELECT
    customer_id, group_id, raised_total / summed AS required_check_measure, offer_discount_depth,
    count(transaction_id) AS later_receipts,
    count(*) FILTER (met) AS qualifying_receipts,
    min(transaction_datetime) FILTER (met) AS first_qualified_at
FROM judged
GROUP BY ALL
