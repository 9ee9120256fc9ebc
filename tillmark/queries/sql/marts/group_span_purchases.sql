-- History rows in each pair's span.
SELECT customer_id, group_id, span_purchases FROM group_affinity
