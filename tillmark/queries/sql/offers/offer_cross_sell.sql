-- One row per price row of the picked product that pays for the depth.
SELECT customer_id, sku_name, offer_discount_depth
FROM shelf_candidates JOIN cross_sell_sku USING (customer_id, sku_id)
WHERE pays
