-- Classes by the share of revenue that better-selling products take.
WITH revenue AS (
    SELECT transaction_store_id, sku_id, sum(sku_summ_paid)::DECIMAL(18, 2) AS total_paid
    FROM receipt_lines JOIN receipts USING (transaction_id)
    WHERE sku_id IS NOT NULL AND transaction_store_id IS NOT NULL
    GROUP BY ALL
    HAVING total_paid > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sku_rank,
        sum(total_paid) OVER best_first - total_paid AS ahead,
        sum(total_paid) OVER (PARTITION BY transaction_store_id) AS overall
    FROM revenue
    WINDOW best_first AS (PARTITION BY transaction_store_id ORDER BY total_paid DESC, sku_id)
)
SELECT
    transaction_store_id, sku_id, total_paid, sku_rank,
    ahead / overall AS share_before,
    CASE
        WHEN ahead < 0.8 * overall THEN 'A' WHEN ahead < 0.95 * overall THEN 'B' ELSE 'C'
    END AS revenue_class
FROM ranked
