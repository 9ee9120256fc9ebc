-- The same, counted in receipts.
-- let pair_counts = pair_counts_in_receipts
SELECT * FROM group_measures
