-- Every receipt against its lines.
WITH compared AS (
    SELECT
        transaction_id, transaction_summ,
        coalesce(sum(sku_summ), 0)::DECIMAL(18, 2) AS lines_summ,
        count(line.transaction_id) AS line_count,
        count(*) FILTER (sku_summ - sku_discount != sku_summ_paid) AS unbalanced_lines
    FROM receipts LEFT JOIN receipt_lines AS line USING (transaction_id)
    GROUP BY ALL
)
SELECT
    transaction_id,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN transaction_summ IS NULL THEN 'no_total'
        WHEN transaction_summ != lines_summ THEN 'total_differs'
        WHEN unbalanced_lines > 0 THEN 'line_unbalanced'
    END AS problem,
    transaction_summ, lines_summ, line_count, unbalanced_lines
FROM compared
WHERE problem IS NOT NULL
