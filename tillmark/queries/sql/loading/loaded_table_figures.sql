-- The control figures of the loaded tables.
-- let personal_information = loaded_personal_information
-- let sku_groups = loaded_sku_groups
-- let cards = loaded_cards
-- let product_grid = loaded_product_grid
-- let store_prices = loaded_store_prices
-- let receipts = loaded_receipts
-- let receipt_lines = loaded_receipt_lines
-- let analysis_dates = loaded_analysis_dates
SELECT * FROM export_all
