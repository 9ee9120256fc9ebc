-- The pooled chances of moving, applied month after month.
WITH RECURSIVE chances AS (
    SELECT
        from_segment, to_segment,
        sum(customers) / sum(sum(customers)) OVER (PARTITION BY from_segment) AS chance
    FROM segment_migration
    WHERE from_segment >= 0
    GROUP BY from_segment, to_segment
), projected AS (
    SELECT 0 AS months_ahead, coalesce(customer_segment, 0) AS state, count(*)::DOUBLE AS expected
    FROM segment_history
    WHERE as_of = '2025-01-01'
    GROUP BY ALL
    UNION ALL
    SELECT months_ahead + 1, coalesce(to_segment, state), sum(expected * coalesce(chance, 1))
    FROM projected LEFT JOIN chances ON from_segment = state
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT
    months_ahead::INTEGER AS months_ahead,
    state::INTEGER AS customer_segment,
    coalesce(expected, 0) AS expected_customers
FROM (FROM range(1, 13) AS months(months_ahead), range(28) AS states(state))
LEFT JOIN projected USING (months_ahead, state)
