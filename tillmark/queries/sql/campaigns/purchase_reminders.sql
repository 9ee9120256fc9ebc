-- Steady groups whose latest purchase plus the mean gap falls into the next two weeks.
WITH bought AS (
    SELECT DISTINCT customer_id, group_id, transaction_id, transaction_datetime AS moment
    FROM matched_lines
    WHERE customer_id IS NOT NULL AND group_id IS NOT NULL AND transaction_datetime IS NOT NULL
), spaced AS (
    SELECT
        customer_id, group_id,
        epoch_us(moment) - lag(epoch_us(moment)) OVER (pair ORDER BY moment) AS gap,
        count(*) OVER pair - 1 AS gaps,
        max(moment) OVER pair AS latest,
        epoch_us(max(moment) OVER pair) - epoch_us(min(moment) OVER pair) AS spread
    FROM bought
    WINDOW pair AS (PARTITION BY customer_id, group_id)
), timed AS (
    SELECT customer_id, group_id, spread, gaps, latest + to_microseconds(spread // gaps) AS due
    FROM spaced
    WHERE gaps >= 3
    GROUP BY customer_id, group_id, spread, gaps, latest
    HAVING 10 * sum(abs(gap::HUGEINT * gaps - spread)) < 9 * spread::HUGEINT * gaps
)
SELECT customer_id, group_id, spread / gaps / 86400e6 AS usual_gap_days, due::DATE AS due_date
FROM timed
WHERE due >= (FROM analysis_time) AND due < (FROM analysis_time) + INTERVAL 14 DAY
