-- Every customer's receipts, numbered from the latest.
SELECT *, row_number() OVER (
    PARTITION BY customer_id ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC
) AS recency
FROM card_visits
WHERE customer_id IS NOT NULL
