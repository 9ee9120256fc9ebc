-- Every line with its number of price rows.
WITH priced AS (
    SELECT *, (
        SELECT count(*) FROM store_prices AS price
        WHERE price.sku_id = line.sku_id
            AND price.transaction_store_id = receipt.transaction_store_id
    ) AS m
    FROM receipt_lines AS line JOIN receipts AS receipt USING (transaction_id)
)
SELECT
    transaction_store_id,
    count(*) AS line_count,
    count(*) FILTER (m = 0) AS unpriced_lines,
    count(DISTINCT sku_id) FILTER (m = 0) AS unpriced_skus,
    coalesce(sum(sku_summ_paid) FILTER (m = 0), 0)::DECIMAL(18, 2) AS paid_lost,
    count(*) FILTER (m > 1) AS multiplied_lines,
    coalesce(sum((m - 1) * sku_summ_paid) FILTER (m > 1), 0)::DECIMAL(18, 2) AS paid_overstated
FROM priced
GROUP BY ALL
