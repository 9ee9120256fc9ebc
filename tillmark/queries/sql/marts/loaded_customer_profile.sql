-- A full rebuild from the loaded tables.
-- let cards = loaded_cards
-- let receipts = loaded_receipts
-- let analysis_dates = loaded_analysis_dates
SELECT * FROM customer_profile
