-- All offers under looser thresholds, with the customer's segment.
-- let offer_terms = looser_offer_terms
SELECT offer_type, customer_id, customer_segment, item_name, target, offer_discount_depth
FROM all_offers_by_latest_receipts JOIN customer_segment USING (customer_id)
