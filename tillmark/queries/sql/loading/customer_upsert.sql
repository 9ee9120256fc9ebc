-- The last usable record of each customer in place of the stored row.
WITH winners AS (
    SELECT
        id[1] AS customer_id, text[2] AS customer_name, text[3] AS customer_surname,
        text[4] AS customer_primary_email, text[5] AS customer_primary_phone
    FROM ok_records
    WHERE table_name = 'personal_information' AND id[1] IS NOT NULL AND text[2] IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id[1])
), changes AS (
    SELECT * FROM winners EXCEPT SELECT * FROM personal_information
)
SELECT
    *,
    IF(
        customer_id IN (SELECT customer_id FROM personal_information), 'updated', 'inserted'
    ) AS change_kind
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM personal_information ANTI JOIN changes USING (customer_id)
