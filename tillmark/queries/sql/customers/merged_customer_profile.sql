-- The profile of clusters.
-- let cards = pooled_cards
SELECT
    cluster_id, cluster_size, customer_average_check, customer_frequency, customer_churn_rate,
    customer_segment, customer_primary_store
FROM customer_profile JOIN customer_identity_clusters USING (customer_id)
