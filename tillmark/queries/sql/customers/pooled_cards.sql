-- Cards owned by their owner's cluster.
SELECT customer_card_id, cluster_id AS customer_id
FROM cards LEFT JOIN customer_identity_clusters USING (customer_id)
