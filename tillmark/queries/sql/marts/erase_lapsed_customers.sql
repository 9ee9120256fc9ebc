-- Rows before and after the erasure, and a control total, of each changed table and mart.
WITH figures(table_name, rows_before, rows_after, total) AS (
    SELECT
        'personal_information', count(*), count(*) FILTER (gone.customer_id IS NULL),
        sum(customer_id) FILTER (gone.customer_id IS NULL)::DECIMAL(38, 11)
    FROM personal_information LEFT JOIN lapsed_customers AS gone USING (customer_id)
    UNION ALL
    SELECT 'cards', (SELECT count(*) FROM cards), count(*), sum(customer_card_id)::DECIMAL(38, 11)
    FROM remaining_cards
    UNION ALL
    SELECT
        'receipts', count(*), count(*),
        sum(customer_card_id) FILTER (gone.customer_id IS NULL)::DECIMAL(38, 11)
    FROM receipts
    LEFT JOIN cards USING (customer_card_id)
    LEFT JOIN lapsed_customers AS gone USING (customer_id)
    UNION ALL
    SELECT mart, earlier.row_count, later.row_count, later.control_total
    FROM materialize_marts AS earlier JOIN remaining_marts AS later USING (mart)
)
SELECT table_name, rows_before, rows_after, coalesce(total, 0)::DECIMAL(38, 11) AS control_total
FROM figures
