-- The start of the last full quarter, as an analysis time.
SELECT TIMESTAMP '2024-10-01' AS analysis_formation
