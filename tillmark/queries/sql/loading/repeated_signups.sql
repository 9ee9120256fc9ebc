-- Forms joined to the customers and earlier forms with the same contact value.
WITH people AS (
    SELECT * FROM canonical_contacts UNION ALL BY NAME SELECT * FROM canonical_form_contacts
), held AS (
    SELECT * FROM (
        SELECT customer_id, form_id, 'email' AS kind, email AS value FROM people
        UNION ALL
        SELECT customer_id, form_id, 'phone', phone FROM people
    )
    WHERE value != ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
)
SELECT
    form.form_id,
    min(other.customer_id) AS customer_id,
    min(other.form_id) AS earlier_form_id,
    IF(count(DISTINCT kind) = 2, 'both', min(kind)) AS matched_by
FROM held AS form JOIN held AS other USING (kind, value)
WHERE form.form_id IS NOT NULL AND (other.form_id IS NULL OR other.form_id < form.form_id)
GROUP BY form.form_id
