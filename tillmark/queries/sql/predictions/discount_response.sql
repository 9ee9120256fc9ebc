-- Least squares from the deviations of rate and quantity from their group's means.
WITH sales AS (
    SELECT
        group_id,
        (100 * sku_discount)::BIGINT / (100 * sku_summ)::BIGINT AS rate,
        sku_amount::DOUBLE AS quantity,
        rate - avg(rate) OVER (PARTITION BY group_id) AS deviation
    FROM receipt_lines JOIN product_grid USING (sku_id)
    WHERE group_id IS NOT NULL
        AND sku_amount > 0
        AND sku_summ > 0
        AND sku_discount BETWEEN 0 AND sku_summ
)
SELECT
    group_id,
    count(*) AS line_count,
    avg(rate) AS mean_rate,
    IF(count(DISTINCT rate) > 1, sum(deviation * quantity) / sum(deviation ^ 2), NULL) AS slope,
    avg(quantity) - slope * mean_rate AS intercept
FROM sales
GROUP BY group_id
