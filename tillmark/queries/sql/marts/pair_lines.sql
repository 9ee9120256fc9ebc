-- Line and receipt counts, bounds and the smallest discount per customer and group.
SELECT
    customer_id, group_id,
    min(transaction_datetime) AS first_at,
    max(transaction_datetime) AS last_at,
    count(*) AS lines,
    count(*) FILTER (sku_discount > 0) AS discounted_lines,
    count(DISTINCT transaction_id) AS receipts,
    count(DISTINCT transaction_id) FILTER (sku_discount > 0) AS discounted_receipts,
    min(nullif(sku_discount, 0) / nullif(sku_summ, 0)) AS min_discount,
    min(floor(
        (200000 * nullif(sku_discount, 0))::BIGINT / (100 * nullif(sku_summ, 0))::BIGINT
    ))::BIGINT * 0.05 AS depth
FROM matched_lines
WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY ALL
