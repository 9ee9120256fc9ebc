-- The records of the deliveries without a fault.
SELECT * FROM ok_records ANTI JOIN import_rejects USING (delivery_id)
