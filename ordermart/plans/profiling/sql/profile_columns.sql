-- uses: export_cells
SELECT column_name,
       place::INTEGER AS column_position,
       (SELECT count(*) FROM order_export) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) AS distinct_count
FROM unnest(['row_id', 'order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id',
             'customer_name', 'segment', 'country', 'city', 'state', 'postal_code',
             'sales_region', 'product_id', 'category', 'sub_category', 'product_name',
             'sales_amount', 'quantity', 'discount', 'profit'])
     WITH ORDINALITY AS listed (column_name, place)
LEFT JOIN export_cells USING (column_name)
GROUP BY column_name, place
