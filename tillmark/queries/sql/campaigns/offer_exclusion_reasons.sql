-- The first test at which all of a customer's groups have dropped out.
SELECT
    customer_id,
    count(group_id) AS groups_bought,
    count(*) FILTER (active) AS passed_churn,
    count(*) FILTER (active AND full_price) AS passed_share,
    count(*) FILTER (qualifies) AS qualifying,
    CASE
        WHEN (customer_id IN (SELECT customer_id FROM cards)) IS NOT TRUE THEN 'no_card'
        WHEN (customer_id IN (SELECT customer_id FROM card_visits)) IS NOT TRUE THEN 'no_receipt'
        WHEN groups_bought = 0 THEN 'no_group'
        WHEN passed_churn = 0 THEN 'churn'
        WHEN passed_share = 0 THEN 'discount_share'
        WHEN count(min_discount) FILTER (active AND full_price) = 0 THEN 'never_discounted'
        WHEN qualifying = 0 THEN 'margin'
        ELSE 'offered'
    END AS outcome
FROM personal_information LEFT JOIN tested_groups USING (customer_id)
GROUP BY customer_id
