-- A full rebuild from the loaded tables.
-- let cards = loaded_cards
-- let product_grid = loaded_product_grid
-- let store_prices = loaded_store_prices
-- let receipts = loaded_receipts
-- let receipt_lines = loaded_receipt_lines
-- let analysis_dates = loaded_analysis_dates
SELECT * FROM groups
