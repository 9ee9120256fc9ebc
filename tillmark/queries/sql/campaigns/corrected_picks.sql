-- The group offer with groups judged by receipts.
-- let group_measures = group_measures_corrected
SELECT * FROM offer_group
