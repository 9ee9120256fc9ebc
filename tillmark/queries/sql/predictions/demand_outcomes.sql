-- The lines of each earlier group on every forecast day.
SELECT group_id, day::DATE AS business_date, count(*) FILTER (sold_on = day) AS actual_lines
FROM dated_group_lines,
    generate_series(DATE '2024-12-01', DATE '2024-12-28', INTERVAL 1 DAY) AS days(day)
GROUP BY group_id, day
HAVING min(sold_on) < '2024-12-01'
