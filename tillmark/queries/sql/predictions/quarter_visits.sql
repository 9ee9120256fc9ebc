-- Customers' dated receipts, told apart into those before the last quarter and those in it.
SELECT
    *,
    transaction_datetime < '2024-10-01' AS is_before,
    NOT is_before AND transaction_datetime < '2025-01-01' AS is_during
FROM card_visits
WHERE customer_id IS NOT NULL AND transaction_datetime IS NOT NULL
