-- uses: parsed_lines
SELECT count(*) AS total_rows,
       count(*) FILTER (NOT is_valid) AS bad_rows,
       count(*) - count(ordered) AS bad_order_date,
       count(*) - count(shipped) AS bad_ship_date,
       count(*) - count(amount) AS bad_sales_amount,
       count(*) - count(units) AS bad_quantity,
       count(*) - count(rebate) AS bad_discount,
       count(*) - count(gain) AS bad_profit,
       if(bad_rows = 0, 'PASS', 'WARNING') AS status
FROM parsed_lines
