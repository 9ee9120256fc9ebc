-- A load in which only the receipts files are looked at.
-- let import_records = receipt_files
SELECT * FROM loaded_receipts
