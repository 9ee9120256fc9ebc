-- The table with the accepted deliveries appended.
SELECT * FROM personal_information
UNION ALL
SELECT id[1], text[2], text[3], text[4], text[5]
FROM accepted_records
WHERE table_name = 'personal_information'
