-- The established picks against the corrected ones. A group's depth is the same in both.
SELECT
    customer_id,
    established.group_id AS old_group_id, established.offer_discount_depth AS old_depth,
    corrected.group_id AS new_group_id, corrected.offer_discount_depth AS new_depth,
    CASE
        WHEN old_group_id IS NULL THEN 'gained'
        WHEN new_group_id IS NULL THEN 'lost'
        ELSE 'other_group'
    END AS change_kind
FROM offer_group AS established FULL JOIN corrected_picks AS corrected USING (customer_id)
WHERE old_group_id IS DISTINCT FROM new_group_id
