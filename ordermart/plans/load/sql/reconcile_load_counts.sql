-- uses: matched_lines
SELECT (SELECT count(*) FROM order_export) AS staged_rows,
       count(*) AS valid_rows,
       count(customer_key + product_key + location_key + ship_mode_key) AS resolved_rows,
       count(*) - count(customer_key) AS no_customer,
       count(*) - count(product_key) AS no_product,
       count(*) - count(location_key) AS no_location,
       count(*) - count(ship_mode_key) AS no_ship_mode,
       if(resolved_rows = valid_rows, 'PASS', 'WARNING') AS status
FROM matched_lines
