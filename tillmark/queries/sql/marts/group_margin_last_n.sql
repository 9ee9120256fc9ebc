-- The margin of the latest three purchases.
SELECT customer_id, group_id, sum(group_summ_paid - group_cost)::DECIMAL(27, 11) AS group_margin
FROM (
    SELECT * FROM purchase_history
    WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
    QUALIFY 3 >= row_number() OVER (
        PARTITION BY customer_id, group_id
        ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC
    )
)
GROUP BY ALL
