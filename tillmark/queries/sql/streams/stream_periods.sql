-- The stream ends at the batch result.
SELECT * FROM periods
