-- Rows, customers and a control total of each mart.
WITH controlled AS (
    SELECT 'customer_profile' AS mart, customer_id, customer_segment::DECIMAL(27, 11) AS figure
    FROM customer_profile
    UNION ALL SELECT 'purchase_history', customer_id, group_summ_paid FROM purchase_history
    UNION ALL SELECT 'periods', customer_id, group_purchase FROM periods
    UNION ALL SELECT 'groups', customer_id, group_margin FROM groups
)
SELECT
    mart,
    count(mart_row.mart) AS row_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(figure), 0)::DECIMAL(27, 11) AS control_total
FROM (VALUES ('customer_profile'), ('purchase_history'), ('periods'), ('groups')) AS marts(mart)
LEFT JOIN controlled AS mart_row USING (mart)
GROUP BY ALL
