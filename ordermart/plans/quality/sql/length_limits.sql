-- The greatest length that each text column may have.
SELECT unnest(names) AS column_name, max_allowed
FROM (VALUES (10, ['postal_code', 'quantity', 'discount']),
             (20, ['order_id', 'order_date', 'ship_date', 'customer_id']),
             (30, ['ship_mode', 'segment', 'sales_region', 'product_id', 'category', 'sub_category',
                   'sales_amount', 'profit']),
             (60, ['country', 'city', 'state']),
             (100, ['customer_name']),
             (300, ['product_name'])) AS limits (max_allowed, names)
