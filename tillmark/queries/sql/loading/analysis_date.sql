-- The analysis time beside the times of the receipts.
SELECT
    (FROM analysis_time) AS analysis_formation,
    min(transaction_datetime) AS first_receipt,
    max(transaction_datetime) AS last_receipt,
    count(*) FILTER (transaction_datetime > (FROM analysis_time)) AS later_receipts,
    count(*) - count(transaction_datetime) AS undated_receipts
FROM receipts
