-- The cards that belong to no lapsed customer.
SELECT * FROM cards ANTI JOIN lapsed_customers USING (customer_id)
