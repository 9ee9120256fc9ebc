-- Control figures of every table before and after the load.
WITH delivered AS (
    SELECT table_name, delivery_id IN (SELECT delivery_id FROM import_rejects) AS refused
    FROM import_records
    WHERE line_no > 1
)
SELECT
    table_name,
    earlier.row_count AS rows_before,
    count(*) FILTER (NOT refused) AS rows_added,
    count(*) FILTER (refused) AS rows_refused,
    later.row_count AS rows_after,
    later.null_cells,
    later.money_total
FROM export_all AS earlier
JOIN loaded_table_figures AS later USING (table_name)
LEFT JOIN delivered USING (table_name)
GROUP BY ALL
