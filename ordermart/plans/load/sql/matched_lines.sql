-- uses: parsed_lines
SELECT row_id AS source_row_id,
       order_id,
       strftime(ordered, '%Y%m%d')::BIGINT AS order_date_key,
       strftime(shipped, '%Y%m%d')::BIGINT AS ship_date_key,
       customer_key, product_key, location_key, ship_mode_key,
       units AS quantity, amount AS sales_amount, rebate AS discount, gain AS profit
FROM parsed_lines
LEFT JOIN (SELECT customer_id, min(customer_key) AS customer_key
           FROM dim_customer GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT * EXCLUDE (product_key), min(product_key) AS product_key
           FROM dim_product GROUP BY ALL) USING (product_id, product_name, category, sub_category)
LEFT JOIN (SELECT * EXCLUDE (location_key, country), min(location_key) AS location_key
           FROM dim_location GROUP BY ALL) USING (city, state, postal_code, sales_region)
LEFT JOIN (SELECT ship_mode, min(ship_mode_key) AS ship_mode_key
           FROM dim_ship_mode GROUP BY ALL) USING (ship_mode)
WHERE is_valid
