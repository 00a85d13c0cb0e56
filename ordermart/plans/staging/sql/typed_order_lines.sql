-- uses: parsed_lines
SELECT row_id, order_id, ordered AS order_date, shipped AS ship_date, ship_mode,
       customer_id, customer_name, segment,
       country, city, state, trim(postal_code, ' ') AS postal_code, sales_region,
       product_id, category, sub_category, product_name,
       amount AS sales_amount, units AS quantity, rebate AS discount, gain AS profit,
       units <= 0 AS non_positive_quantity,
       rebate NOT BETWEEN 0 AND 1 AS discount_out_of_range
FROM parsed_lines
WHERE is_valid
