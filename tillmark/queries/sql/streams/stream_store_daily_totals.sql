-- Dated receipts by store and day.
SELECT
    transaction_store_id,
    transaction_datetime::DATE AS business_date,
    count(*) AS receipt_count,
    coalesce(sum(transaction_summ), 0)::DECIMAL(18, 2) AS total_summ,
    count(customer_id) AS loyalty_receipts,
    count(DISTINCT customer_id) AS customers
FROM receipts LEFT JOIN cards USING (customer_card_id)
WHERE transaction_datetime IS NOT NULL
GROUP BY ALL
