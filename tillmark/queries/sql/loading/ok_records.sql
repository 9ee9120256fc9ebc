-- Well-formed records, with one list of values per type, by the place of the field.
SELECT
    record_id, delivery_id, table_name,
    list(id ORDER BY place) AS id,
    list(text ORDER BY place) AS text,
    list(money ORDER BY place) AS money,
    list(amount ORDER BY place) AS quantity,
    list(time ORDER BY place) AS time
FROM ok_fields
GROUP BY ALL
