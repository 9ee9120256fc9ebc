-- Every receipt with the last edit of its card before it.
WITH owners AS (
    SELECT
        visit.transaction_summ,
        visit.customer_id AS listed,
        IF(edit.edit_id IS NULL, visit.customer_id, edit.customer_id) AS holder
    FROM card_visits AS visit
    LEFT JOIN card_edits AS edit
        ON edit.customer_card_id = visit.customer_card_id
        AND edit.edit_kind IN ('INSERT', 'UPDATE')
        AND edit.effective_at <= visit.transaction_datetime
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY effective_at DESC, edit_id DESC
    )
), credits AS (
    SELECT listed AS customer_id, true AS is_listed, transaction_summ FROM owners
    UNION ALL
    SELECT holder, false, transaction_summ FROM owners
)
SELECT
    customer_id,
    count(*) FILTER (is_listed) AS listed_receipts,
    coalesce(sum(transaction_summ) FILTER (is_listed), 0)::DECIMAL(18, 2) AS listed_summ,
    count(*) FILTER (NOT is_listed) AS owned_receipts,
    coalesce(sum(transaction_summ) FILTER (NOT is_listed), 0)::DECIMAL(18, 2) AS owned_summ
FROM credits
WHERE customer_id IS NOT NULL
GROUP BY ALL
