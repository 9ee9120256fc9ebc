-- The profile after the load against the one before it.
SELECT
    customer_id,
    IF(earlier.customer_id IS NULL, 'added', 'changed') AS change_kind,
    earlier.customer_segment AS old_segment,
    later.customer_segment AS new_segment,
    earlier.customer_primary_store AS old_store,
    later.customer_primary_store AS new_store
FROM loaded_customer_profile AS later LEFT JOIN customer_profile AS earlier USING (customer_id)
WHERE change_kind = 'added' OR (old_segment, old_store) IS DISTINCT FROM (new_segment, new_store)
