-- Emails trimmed and with A to Z lower-cased, and phones as their digits.
SELECT
    customer_id,
    translate(
        trim(customer_primary_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS email,
    regexp_replace(customer_primary_phone, '[^0-9]', '', 'g') AS phone
FROM personal_information
