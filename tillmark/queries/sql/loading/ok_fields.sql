-- The fields of well-formed records.
SELECT * FROM record_fields QUALIFY bool_and(fits) OVER (PARTITION BY record_id)
