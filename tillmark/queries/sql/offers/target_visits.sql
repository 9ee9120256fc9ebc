-- Visit targets by the programme's formula.
SELECT
    customer_id,
    TIMESTAMP '2025-01-06' AS start_date,
    TIMESTAMP '2025-02-03' AS end_date,
    try_cast(by_seconds + added_visits AS BIGINT) AS required_transaction_count
FROM usual_visits
