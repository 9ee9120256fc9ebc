-- The table with the accepted deliveries appended.
SELECT * FROM analysis_dates
UNION ALL
SELECT time[1] FROM accepted_records WHERE table_name = 'analysis_dates'
