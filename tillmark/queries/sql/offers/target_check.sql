-- The targets of both methods.
SELECT 1 AS method, * FROM target_check_period UNION ALL SELECT 2, * FROM target_check_last_n
