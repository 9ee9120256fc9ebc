-- Cost, list value and paid value per receipt and group, each line once per price row.
SELECT
    customer_id, transaction_id, transaction_datetime, group_id,
    sum(sku_purchase_price::DECIMAL(20, 2) * sku_amount)::DECIMAL(27, 11) AS group_cost,
    sum(sku_summ)::DECIMAL(18, 2) AS group_summ,
    sum(sku_summ_paid)::DECIMAL(18, 2) AS group_summ_paid
FROM matched_lines JOIN store_prices USING (transaction_store_id, sku_id)
GROUP BY ALL
