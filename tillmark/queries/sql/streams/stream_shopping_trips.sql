-- Trips numbered by counting the gaps of more than 30 minutes.
WITH marked AS (
    SELECT *, coalesce(transaction_datetime > INTERVAL 30 MINUTE + lag(transaction_datetime) OVER (
        PARTITION BY customer_id, transaction_store_id ORDER BY transaction_datetime
    ), true) AS opens
    FROM located_visits
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY customer_id, transaction_store_id ORDER BY transaction_datetime
    ) AS trip
    FROM marked
)
SELECT
    customer_id, transaction_store_id,
    min(transaction_datetime) AS trip_start,
    max(transaction_datetime) AS trip_end,
    count(*) AS receipt_count,
    coalesce(sum(transaction_summ), 0)::DECIMAL(18, 2) AS total_summ
FROM numbered
GROUP BY customer_id, transaction_store_id, trip
