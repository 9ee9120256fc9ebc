-- An export reads back as the table itself.
SELECT * FROM personal_information
