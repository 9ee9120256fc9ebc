-- Signups in the shape of the customer table.
SELECT * RENAME (form_id AS customer_id) FROM signups
