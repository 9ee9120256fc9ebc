-- Frequent sets grown by one group at a time, each with the baskets that hold it.
WITH RECURSIVE items AS (
    SELECT DISTINCT transaction_id, group_id
    FROM receipt_lines JOIN product_grid USING (sku_id)
    WHERE transaction_id IS NOT NULL AND group_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT transaction_id) FROM items
), grown AS (
    SELECT DISTINCT transaction_id, []::BIGINT[] AS ids FROM items
    UNION ALL
    SELECT transaction_id, list_append(ids, group_id)
    FROM grown JOIN items USING (transaction_id)
    WHERE len(ids) = 0 OR group_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, group_id) >= greatest(5, (FROM total) / 200)
)
SELECT
    array_to_string(ids, ',') AS group_ids,
    len(ids)::INTEGER AS set_size,
    count(*) AS baskets,
    count(*) / (FROM total) AS support
FROM grown
WHERE len(ids) > 0
GROUP BY ids
