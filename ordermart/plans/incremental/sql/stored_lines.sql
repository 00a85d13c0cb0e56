SELECT f.*, customer_id, product_id, product_name, category, sub_category,
       city, state, postal_code, sales_region, ship_mode,
       ordered.full_date AS order_date, shipped.full_date AS ship_date,
       ordered.year_number, ordered.month_number
FROM fact_sales AS f
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_ship_mode USING (ship_mode_key)
LEFT JOIN dim_date AS ordered ON ordered.date_key = order_date_key
LEFT JOIN dim_date AS shipped ON shipped.date_key = ship_date_key
