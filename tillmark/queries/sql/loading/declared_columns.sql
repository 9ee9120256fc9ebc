-- The columns of the base tables in file order, each with its kind.
SELECT
    table_name,
    len(names) AS width,
    unnest(range(1, len(names) + 1)) AS place,
    unnest(names) AS column_name,
    unnest(kinds) AS kind
FROM (VALUES
    (
        'personal_information',
        [
            'customer_id', 'customer_name', 'customer_surname', 'customer_primary_email',
            'customer_primary_phone'
        ],
        ['id', 'text', 'text', 'text', 'text']
    ),
    ('sku_groups', ['group_id', 'group_name'], ['id', 'text']),
    ('cards', ['customer_card_id', 'customer_id'], ['id', 'id']),
    ('product_grid', ['sku_id', 'sku_name', 'group_id'], ['id', 'text', 'id']),
    (
        'store_prices',
        ['transaction_store_id', 'sku_id', 'sku_purchase_price', 'sku_retail_price'],
        ['id', 'id', 'money', 'money']
    ),
    (
        'receipts',
        [
            'transaction_id', 'customer_card_id', 'transaction_summ', 'transaction_datetime',
            'transaction_store_id'
        ],
        ['id', 'id', 'money', 'time', 'id']
    ),
    (
        'receipt_lines',
        ['transaction_id', 'sku_id', 'sku_amount', 'sku_summ', 'sku_summ_paid', 'sku_discount'],
        ['id', 'id', 'quantity', 'money', 'money', 'money']
    ),
    ('analysis_dates', ['analysis_formation'], ['time'])
) AS declared(table_name, names, kinds)
