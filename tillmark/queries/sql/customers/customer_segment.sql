-- The three classes as the digits of a segment number from 1 to 27.
SELECT
    * EXCLUDE (spend.cumulative_share, pace.cumulative_share),
    (
        9 * (list_position(['Low', 'Medium', 'High'], customer_average_check_segment) - 1)
        + 3 * (list_position(['Rarely', 'Occasionally', 'Often'], customer_frequency_segment) - 1)
        + list_position(['Low', 'Medium', 'High'], customer_churn_rate_segment)
    )::INTEGER AS customer_segment
FROM customer_check_segment AS spend
JOIN customer_frequency_segment AS pace USING (customer_id)
JOIN customer_churn_segment USING (customer_id)
