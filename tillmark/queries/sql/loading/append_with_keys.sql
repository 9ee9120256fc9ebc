-- Named forms, numbered after the largest ids.
SELECT
    row_number() OVER by_form + (SELECT coalesce(max(customer_id), 0) FROM personal_information)
        AS customer_id,
    row_number() OVER by_form + (SELECT coalesce(max(customer_card_id), 0) FROM cards)
        AS customer_card_id,
    *
FROM signups
WHERE customer_name IS NOT NULL
WINDOW by_form AS (ORDER BY form_id)
