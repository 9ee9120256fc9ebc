-- Goals from the receipts before the quarter, against the numbered receipts within it.
WITH paces AS (
    SELECT
        customer_id,
        count(*)::HUGEINT AS n,
        epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)) AS span
    FROM card_visits
    WHERE customer_id IS NOT NULL AND transaction_datetime < '2024-10-01'
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id
    ) AS place
    FROM card_visits
    WHERE transaction_datetime >= '2024-10-01' AND transaction_datetime < '2025-01-01'
), goals AS (
    SELECT customer_id, ((2 * n * 92 * 86400000000 + span) // (2 * span) + 1)::BIGINT AS goal
    FROM paces
    WHERE span > 0
)
SELECT
    customer_id,
    goal AS required_transaction_count,
    count(place) AS visits,
    max(transaction_id) FILTER (place = goal) AS reached_transaction_id,
    max(transaction_datetime) FILTER (place = goal) AS reached_at
FROM goals LEFT JOIN numbered USING (customer_id)
GROUP BY ALL
