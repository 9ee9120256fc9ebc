-- 28 days, in seconds and in days, over each customer's days per visit, rounded half up.
SELECT
    customer_id, added_visits,
    (2 * 2419200 * day * receipt_count + span) // nullif(2 * span, 0) AS by_seconds,
    (2 * 28 * day * receipt_count + span) // nullif(2 * span, 0) AS by_days
FROM customer_totals JOIN (SELECT *, 86400000000::HUGEINT AS day FROM offer_terms) ON true
WHERE customer_id IS NOT NULL
