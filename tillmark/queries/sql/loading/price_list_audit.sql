-- The first problem of every store and SKU.
WITH compared AS (
    SELECT
        *,
        sum(sku_retail_price) FILTER (sku_retail_price > 0) OVER (PARTITION BY sku_id) AS total,
        count(*) FILTER (sku_retail_price > 0) OVER (PARTITION BY sku_id) AS n
    FROM store_prices
    WHERE sku_id IS NOT NULL
)
SELECT
    transaction_store_id, sku_id,
    CASE
        WHEN count(sku_purchase_price + sku_retail_price) < count(*) THEN 'missing_price'
        WHEN count(DISTINCT (sku_purchase_price, sku_retail_price)) > 1 THEN 'conflicting_prices'
        WHEN bool_or(sku_retail_price < sku_purchase_price) THEN 'below_cost'
        WHEN bool_or(sku_retail_price * n NOT BETWEEN 0.75 * total AND 1.25 * total)
        THEN 'far_from_chain'
    END AS problem,
    count(*) AS price_rows,
    max(sku_retail_price)::DECIMAL(18, 2) AS highest_retail_price,
    max(total / n) AS chain_retail_price
FROM compared
GROUP BY transaction_store_id, sku_id
HAVING problem IS NOT NULL
