-- The canonical email and phone of every form.
-- let personal_information = forms_as_customers
SELECT customer_id AS form_id, email, phone FROM canonical_contacts
