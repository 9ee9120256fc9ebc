-- Lines of the group over history rows in its span.
SELECT
    customer_id, group_id,
    lines AS group_purchase,
    span_rows AS span_purchases,
    lines / nullif(span_rows, 0) AS group_affinity_index
FROM pair_spans
