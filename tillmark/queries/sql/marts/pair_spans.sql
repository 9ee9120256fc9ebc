-- The history rows and receipts of the customer within each pair's span.
SELECT
    p.*,
    count(h.transaction_id) AS span_rows,
    count(DISTINCT h.transaction_id) AS span_receipts
FROM pair_lines AS p
LEFT JOIN purchase_history AS h
    ON h.customer_id = p.customer_id AND h.transaction_datetime BETWEEN p.first_at AND p.last_at
GROUP BY ALL
