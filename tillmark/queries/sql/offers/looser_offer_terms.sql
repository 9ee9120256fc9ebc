-- The thresholds of the SQL example.
SELECT
    3 AS latest_receipts, 1.3 AS k, 1 AS added_visits,
    5 AS max_churn, 50 AS max_discount_share, 40 AS margin_share,
    5 AS n_groups, 1.2 AS max_stability, 2.5 AS max_sku_share
