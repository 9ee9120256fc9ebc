-- Receipt totals per customer, all ownerless cards being one customer. Times are microseconds.
SELECT
    customer_id,
    count(*) AS receipt_count,
    sum(transaction_summ) AS total_summ,
    (100 * sum(transaction_summ))::HUGEINT / count(transaction_summ) AS average_cents,
    max(transaction_datetime) AS last_visit,
    (epoch_us(max(transaction_datetime)) - epoch_us(min(transaction_datetime)))::HUGEINT AS span
FROM card_visits
GROUP BY customer_id
