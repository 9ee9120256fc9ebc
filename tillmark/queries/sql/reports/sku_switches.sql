-- Every purchase of a single product of a group, with the customer's previous one.
WITH moves AS (
    SELECT
        group_id,
        min(sku_id) AS next_sku_id,
        lag(min(sku_id)) OVER (
            PARTITION BY customer_id, group_id ORDER BY transaction_datetime
        ) AS earlier
    FROM matched_lines
    WHERE customer_id IS NOT NULL
        AND group_id IS NOT NULL
        AND transaction_datetime IS NOT NULL
        AND sku_amount > 0
    GROUP BY customer_id, group_id, transaction_datetime
    HAVING count(DISTINCT sku_id) = 1
)
SELECT
    group_id, earlier AS sku_id, next_sku_id,
    count(*) AS purchases,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier) AS share
FROM moves
WHERE earlier IS NOT NULL
GROUP BY group_id, earlier, next_sku_id
