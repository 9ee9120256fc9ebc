-- Every card's last valid edit in place of the stored card.
WITH deciding AS (
    SELECT * FROM card_edits
    WHERE CASE
        WHEN edit_kind IN ('INSERT', 'UPDATE')
        THEN customer_id IS NULL OR customer_id IN (SELECT customer_id FROM personal_information)
        WHEN edit_kind = 'DELETE'
        THEN (customer_card_id IN (SELECT customer_card_id FROM receipts)) IS NOT TRUE
    END
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_card_id ORDER BY effective_at DESC, edit_id DESC
    )
)
SELECT customer_card_id, customer_id, edit_id AS last_edit_id
FROM deciding
WHERE edit_kind != 'DELETE'
UNION ALL
SELECT *, NULL FROM cards ANTI JOIN deciding USING (customer_card_id)
