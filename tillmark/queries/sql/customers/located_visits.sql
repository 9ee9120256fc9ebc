-- Receipts with a customer, a time and a store.
SELECT * FROM card_visits
WHERE customer_id IS NOT NULL
    AND transaction_datetime IS NOT NULL
    AND transaction_store_id IS NOT NULL
