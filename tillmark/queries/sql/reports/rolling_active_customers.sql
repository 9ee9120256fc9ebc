-- Every store day against the visits of the thirty days up to it.
WITH seen AS (
    SELECT DISTINCT transaction_store_id, customer_id, transaction_datetime::DATE AS day
    FROM located_visits
)
SELECT
    transaction_store_id, business_date,
    count(DISTINCT customer_id) FILTER (day = business_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day >= business_date - 6) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT transaction_store_id, day AS business_date FROM seen)
JOIN seen USING (transaction_store_id)
WHERE day BETWEEN business_date - 29 AND business_date
GROUP BY ALL
