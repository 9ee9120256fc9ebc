-- The violations of each constraint.
WITH keys AS (
    SELECT DISTINCT column_name, id, true AS found
    FROM constrained_values
    WHERE constraint_kind = 'primary_key'
)
SELECT
    table_name, column_name, constraint_kind,
    CASE constraint_kind
        WHEN 'primary_key' THEN count(id) - count(DISTINCT id)
        WHEN 'not_null' THEN count(*) FILTER (missing)
        ELSE count(id) FILTER (found IS NULL)
    END AS violations
FROM declared_constraints
LEFT JOIN constrained_values USING (table_name, column_name, constraint_kind)
LEFT JOIN keys USING (column_name, id)
GROUP BY table_name, column_name, constraint_kind
