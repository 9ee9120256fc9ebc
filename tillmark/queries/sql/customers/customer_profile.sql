-- Segments with the primary store.
SELECT * EXCLUDE (recent_store, top_store)
FROM customer_segment JOIN customer_primary_store USING (customer_id)
