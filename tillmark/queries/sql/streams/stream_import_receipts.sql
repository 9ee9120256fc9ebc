-- The first record of every new receipt.
SELECT
    id[1] AS transaction_id, id[2] AS customer_card_id, money[3] AS transaction_summ,
    time[4] AS transaction_datetime, id[5] AS transaction_store_id,
    record_id,
    count(*) OVER (PARTITION BY id[1]) AS copies
FROM ok_records
WHERE table_name = 'receipts'
    AND id[1] IS NOT NULL
    AND id[1] NOT IN (SELECT transaction_id FROM receipts)
QUALIFY record_id = min(record_id) OVER (PARTITION BY id[1])
