-- The absence after every receipt, until the next one or the analysis time, against each rate.
WITH absences AS (
    SELECT
        lead(transaction_datetime) OVER so_far AS back_at,
        epoch_us(coalesce(back_at, (FROM analysis_time))) - epoch_us(transaction_datetime) AS away,
        count(*) OVER so_far AS receipt_count,
        epoch_us(transaction_datetime) - epoch_us(min(transaction_datetime) OVER so_far) AS span
    FROM card_visits
    WHERE customer_id IS NOT NULL AND transaction_datetime < (FROM analysis_time)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY transaction_datetime, transaction_id)
)
SELECT
    rate::INTEGER AS churn_rate,
    count(*) AS absences,
    count(back_at) AS returns,
    count(back_at) / count(*) AS return_share
FROM absences JOIN range(21) AS rates(rate) ON away::HUGEINT * receipt_count >= rate * span
WHERE span > 0
GROUP BY rate
