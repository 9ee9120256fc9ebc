-- The groups mart with the whole numbers behind it. The usual gap is spread / n microseconds.
WITH counted AS (
    SELECT
        *,
        IF(n = 1, 86400000000, epoch_us(last_at) - epoch_us(first_at) + 1000000)::HUGEINT AS spread
    FROM pair_counts
), spaced AS (
    SELECT *, (epoch_us(transaction_datetime) - lag(epoch_us(transaction_datetime)) OVER (
        PARTITION BY customer_id, group_id ORDER BY transaction_datetime
    ))::HUGEINT AS gap
    FROM purchase_history
), totalled AS (
    SELECT
        customer_id, group_id, n, discounted, around, spread, min_discount, depth,
        max(transaction_datetime) AS latest,
        coalesce(sum(abs(gap * n - spread)), 1) AS deviation,
        coalesce(sum(spread) FILTER (gap IS NOT NULL), 1) AS deviation_unit,
        sum(group_summ_paid - group_cost) AS margin,
        sum(group_summ - group_cost) AS list_margin,
        sum(group_summ) AS list_value,
        sum(group_summ_paid) AS paid
    FROM counted JOIN spaced USING (customer_id, group_id)
    GROUP BY ALL
)
SELECT
    *,
    (epoch_us((FROM analysis_time)) - epoch_us(latest))::HUGEINT * n AS overdue,
    n / nullif(around, 0) AS group_affinity_index,
    deviation / deviation_unit AS group_stability_index
FROM totalled
