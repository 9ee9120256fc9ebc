-- Each customer's stores beside the shares of the products that they bought.
SELECT customer_id, sku_id, group_id, catalogue_share, purchase_share, recent_store, top_store
FROM customer_primary_store LEFT JOIN sku_share USING (customer_id)
