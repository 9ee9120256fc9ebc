-- The earliest recorded analysis time.
SELECT min(analysis_formation) AS analysis_formation FROM analysis_dates
