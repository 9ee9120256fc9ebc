-- The thresholds of the standard campaign.
SELECT
    10 AS latest_receipts, 1.15 AS k, 2 AS added_visits,
    3 AS max_churn, 70 AS max_discount_share, 30 AS margin_share,
    3 AS n_groups, 0.9 AS max_stability, 5.0 AS max_sku_share
