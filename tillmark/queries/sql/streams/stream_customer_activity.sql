-- The measures of the profile.
SELECT
    customer_id, receipt_count, last_visit,
    customer_average_check, customer_frequency, customer_churn_rate
FROM customer_totals JOIN customer_segment USING (customer_id)
