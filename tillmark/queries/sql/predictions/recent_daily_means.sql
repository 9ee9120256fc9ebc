-- The naive forecast: each group's mean over the 28 days before the forecast begins.
SELECT group_id, count(*) / 28 AS daily_lines
FROM dated_group_lines
WHERE sold_on BETWEEN '2024-11-03' AND '2024-11-30'
GROUP BY group_id
