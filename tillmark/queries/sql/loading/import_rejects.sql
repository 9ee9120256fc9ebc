-- The first fault of every faulty record.
WITH keys AS (
    SELECT * FROM constrained_values WHERE constraint_kind = 'primary_key'
), faults AS (
    SELECT record_id, 1 AS priority, status AS reason FROM conform_schema WHERE status != 'ok'
    UNION ALL
    SELECT record_id, 2, 'missing_value'
    FROM constrained_values
    WHERE constraint_kind = 'not_null' AND missing
    UNION ALL
    SELECT later.record_id, 3, 'duplicate_key'
    FROM keys AS later JOIN keys AS earlier USING (column_name, id)
    WHERE earlier.record_id IS NULL OR earlier.record_id < later.record_id
    UNION ALL
    SELECT record_id, 4, 'unknown_reference'
    FROM constrained_values AS child
    WHERE constraint_kind = 'foreign_key' AND record_id IS NOT NULL AND NOT missing AND NOT EXISTS (
        FROM keys AS parent
        WHERE parent.column_name = child.column_name
            AND parent.id = child.id
            AND coalesce(parent.delivery_id, child.delivery_id) = child.delivery_id
    )
)
SELECT record_id, delivery_id, table_name, line_no, arg_min(reason, priority) AS reason, record_text
FROM import_records JOIN faults USING (record_id)
GROUP BY ALL
