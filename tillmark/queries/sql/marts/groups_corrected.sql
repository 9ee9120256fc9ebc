-- The groups mart in receipts, with the share not paid as the average discount.
-- let group_measures = group_measures_corrected
SELECT * REPLACE (1 - group_average_discount AS group_average_discount) FROM groups
