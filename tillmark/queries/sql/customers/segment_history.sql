-- The segment rules applied to the receipts before the first of each month.
WITH totals AS (
    SELECT
        as_of, customer_id,
        count(*) AS n,
        (100 * sum(transaction_summ))::HUGEINT / count(transaction_summ) AS average_cents,
        (epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)))::HUGEINT AS span,
        (epoch_us(as_of) - epoch_us(max(transaction_datetime)))::HUGEINT AS idle
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) m(as_of)
    JOIN card_visits ON transaction_datetime < as_of
    GROUP BY as_of, customer_id
), ranked AS (
    SELECT
        *,
        cume_dist() OVER (PARTITION BY as_of ORDER BY average_cents NULLS LAST) AS spend,
        cume_dist() OVER (PARTITION BY as_of ORDER BY span / n) AS pace
    FROM totals
)
SELECT
    as_of::DATE AS as_of, customer_id,
    average_cents / 100 AS customer_average_check,
    span / n / 86400e6 AS customer_frequency,
    idle * n / nullif(span, 0) AS customer_churn_rate,
    CASE WHEN spend >= 0.9 THEN 18 WHEN spend <= 0.67 THEN 0 ELSE 9 END
    + CASE WHEN pace <= 0.1 THEN 6 WHEN pace >= 0.67 THEN 0 ELSE 3 END
    + CASE
        WHEN span = 0 THEN NULL
        WHEN idle * n <= 2 * span THEN 1
        WHEN idle * n <= 5 * span THEN 2
        ELSE 3
    END AS customer_segment
FROM ranked
WHERE customer_id IS NOT NULL
