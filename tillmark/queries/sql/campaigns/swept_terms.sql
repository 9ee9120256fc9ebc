-- Every combination of the swept thresholds.
SELECT *
FROM (VALUES (1), (2), (3), (5)) AS churn(max_churn),
    (VALUES (30), (70), (100)) AS discounts(max_discount_share),
    (VALUES (10), (30), (50)) AS margins(margin_share)
