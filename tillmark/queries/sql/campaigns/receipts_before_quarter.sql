-- What was known when the last quarter began.
SELECT * FROM receipts WHERE transaction_datetime < (FROM quarter_start)
