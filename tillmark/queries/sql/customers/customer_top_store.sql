-- The store with most receipts.
SELECT customer_id, transaction_store_id AS top_store
FROM card_visits
WHERE customer_id IS NOT NULL
GROUP BY customer_id, transaction_store_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        count(*) DESC, transaction_store_id IS NULL,
        max(transaction_datetime) DESC NULLS FIRST, transaction_store_id
)
