-- The delivered files for the receipts table.
SELECT * FROM import_records WHERE table_name = 'receipts'
