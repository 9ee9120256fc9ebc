-- Customers and spend by the month of the first receipt and the months since.
WITH monthly AS (
    SELECT
        *,
        date_trunc('month', min(transaction_datetime) OVER (PARTITION BY customer_id)) AS cohort
    FROM card_visits
    WHERE customer_id IS NOT NULL AND transaction_datetime IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM monthly GROUP BY ALL
)
SELECT
    cohort::DATE AS cohort_month,
    date_diff('month', cohort, transaction_datetime)::INTEGER AS months_since,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    coalesce(sum(transaction_summ), 0)::DECIMAL(18, 2) AS total_summ
FROM monthly JOIN sizes USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
