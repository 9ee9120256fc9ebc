-- Receipts after an absence of more than five times the days per visit until then.
WITH followed AS (
    SELECT
        *,
        count(*) OVER earlier AS earlier_receipts,
        epoch_us(transaction_datetime) - epoch_us(max(transaction_datetime) OVER earlier) AS away,
        epoch_us(max(transaction_datetime) OVER earlier)
            - epoch_us(min(transaction_datetime) OVER earlier) AS span
    FROM card_visits
    WHERE customer_id IS NOT NULL AND transaction_datetime IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    transaction_id, customer_id, transaction_datetime, earlier_receipts,
    away / 86400e6 AS days_away,
    away / (span / earlier_receipts) AS churn_rate
FROM followed
WHERE span > 0 AND away::HUGEINT * earlier_receipts > 5 * span
