-- The recent store, or the top store without one.
SELECT *, CASE WHEN recent_store = 0 THEN top_store ELSE recent_store END AS customer_primary_store
FROM customer_recent_store JOIN customer_top_store USING (customer_id)
