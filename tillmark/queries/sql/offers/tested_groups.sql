-- The groups mart with the three tests of a group offer.
SELECT
    *,
    depth::DECIMAL(18, 2) AS offer_discount_depth,
    overdue <= max_churn * spread AS active,
    100 * discounted < max_discount_share * n AS full_price,
    CASE
        WHEN list_value > 0 THEN depth * list_value <= margin_share * list_margin
        WHEN list_value < 0 THEN depth * list_value >= margin_share * list_margin
    END AS affordable,
    active AND full_price AND affordable AS qualifies
FROM group_measures JOIN offer_terms ON true
