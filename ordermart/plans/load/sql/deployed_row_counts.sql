-- uses: loadable_lines, product_members, ship_mode_members, calendar_days
SELECT 'staging' AS table_name, count(*) AS row_count FROM order_export
UNION ALL SELECT 'dim_customer', count(*) FROM customer_members
UNION ALL SELECT 'dim_product', count(*) FROM product_members
UNION ALL SELECT 'dim_location', count(*) FROM location_members
UNION ALL SELECT 'dim_ship_mode', count(*) FROM ship_mode_members
UNION ALL SELECT 'dim_date', count(*) FROM calendar_days
UNION ALL SELECT 'fact_sales', count(*) FROM loadable_lines
UNION ALL SELECT 'sales_performance',
                 count(DISTINCT (year(order_date), month(order_date), category, sub_category))
          FROM loadable_lines
