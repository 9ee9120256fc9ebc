-- Receipts joined to the other receipts of their card.
SELECT
    later.transaction_id, later.customer_card_id, later.transaction_datetime,
    later.transaction_store_id,
    max(earlier.transaction_datetime) AS conflict_at
FROM receipts AS later
JOIN receipts AS earlier
    ON earlier.customer_card_id = later.customer_card_id
    AND earlier.transaction_store_id != later.transaction_store_id
    AND earlier.transaction_datetime
        BETWEEN later.transaction_datetime - INTERVAL 15 MINUTE AND later.transaction_datetime
GROUP BY ALL
