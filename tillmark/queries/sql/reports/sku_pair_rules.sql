-- Baskets joined to themselves.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS holding
    FROM (SELECT DISTINCT transaction_id, sku_id FROM receipt_lines)
    WHERE transaction_id IS NOT NULL AND sku_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT transaction_id) FROM items
)
SELECT
    one.sku_id, other.sku_id AS with_sku_id,
    count(*) AS baskets,
    count(*) / one.holding AS confidence,
    count(*) / one.holding / (other.holding / (FROM total)) AS lift
FROM items AS one JOIN items AS other USING (transaction_id)
WHERE one.sku_id != other.sku_id
GROUP BY one.sku_id, other.sku_id, one.holding, other.holding
HAVING baskets >= 5 AND 10000 * baskets >= (FROM total)
