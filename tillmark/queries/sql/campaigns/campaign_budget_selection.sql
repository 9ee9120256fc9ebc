-- The best-scoring picks whose running cost stays within a quarter of the total.
WITH costed AS (
    SELECT *, round(depth * list_value * 0.01, 2)::DECIMAL(18, 2) AS offer_cost FROM picked_groups
), scored AS (
    SELECT
        customer_id, group_id, offer_cost,
        round(
            ((margin * 100000000000)::HUGEINT // (offer_cost * 100)::HUGEINT) * 0.000000001, 4
        )::DECIMAL(18, 4) AS score
    FROM costed
    WHERE offer_cost > 0 AND margin > 0
)
SELECT
    *,
    row_number() OVER best_first AS selection_rank,
    (sum(offer_cost) OVER best_first)::DECIMAL(18, 2) AS running_cost
FROM scored
WINDOW best_first AS (ORDER BY score DESC, customer_id)
QUALIFY 4 * running_cost <= sum(offer_cost) OVER ()
