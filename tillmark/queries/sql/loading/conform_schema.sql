-- The status of every data record.
SELECT
    record_id, record.table_name,
    CASE
        WHEN count(place) = 0 THEN 'bad_shape' WHEN bool_and(fits) THEN 'ok' ELSE 'bad_value'
    END AS status,
    arg_min(column_name, place) FILTER (NOT fits) AS bad_column,
    IF(status = 'ok', sum(money), NULL)::DECIMAL(18, 2) AS money_total,
    IF(status = 'ok', max(time), NULL) AS event_time
FROM import_records AS record LEFT JOIN record_fields USING (record_id)
WHERE line_no > 1
GROUP BY record_id, record.table_name
