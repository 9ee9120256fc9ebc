-- Paid value less cost over the whole history.
SELECT customer_id, group_id, sum(group_summ_paid - group_cost)::DECIMAL(27, 11) AS group_margin
FROM purchase_history
GROUP BY ALL
