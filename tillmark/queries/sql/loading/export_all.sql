-- A backup has the control figures of the tables themselves.
SELECT
    table_name,
    count(cells) AS row_count,
    count(DISTINCT cells) AS distinct_rows,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
    coalesce(sum(money), 0)::DECIMAL(18, 2) AS money_total,
    max(time) AS latest_time
FROM (SELECT DISTINCT table_name FROM declared_columns) LEFT JOIN table_cells USING (table_name)
GROUP BY table_name
