-- The constraints of the base tables. A foreign key refers to the primary key of the same name.
SELECT table_name, column_name, unnest(kinds) AS constraint_kind
FROM (VALUES
    ('personal_information', 'customer_id', ['primary_key', 'not_null']),
    ('personal_information', 'customer_name', ['not_null']),
    ('sku_groups', 'group_id', ['primary_key', 'not_null']),
    ('cards', 'customer_card_id', ['primary_key', 'not_null']),
    ('cards', 'customer_id', ['foreign_key']),
    ('product_grid', 'sku_id', ['primary_key', 'not_null']),
    ('product_grid', 'group_id', ['foreign_key']),
    ('store_prices', 'transaction_store_id', ['not_null']),
    ('store_prices', 'sku_id', ['foreign_key']),
    ('receipts', 'transaction_id', ['primary_key', 'not_null']),
    ('receipts', 'customer_card_id', ['foreign_key']),
    ('receipt_lines', 'transaction_id', ['foreign_key']),
    ('receipt_lines', 'sku_id', ['foreign_key'])
) AS declared(table_name, column_name, kinds)
