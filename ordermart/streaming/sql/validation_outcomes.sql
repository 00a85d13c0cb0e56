-- uses: parsed_lines
SELECT CASE WHEN ordered IS NULL THEN 'order_date'
            WHEN shipped IS NULL THEN 'ship_date'
            WHEN amount IS NULL THEN 'sales_amount'
            WHEN units IS NULL THEN 'quantity'
            WHEN rebate IS NULL THEN 'discount'
            WHEN gain IS NULL THEN 'profit'
            ELSE 'valid' END AS outcome,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       sum(amount) FILTER (is_valid)::DECIMAL(28, 4) AS total_sales
FROM parsed_lines
GROUP BY ALL
