-- uses: parsed_lines
SELECT row_id, order_id, order_date, ship_date, sales_amount, quantity, discount, profit,
       concat_ws(',',
                 CASE WHEN ordered IS NULL THEN 'order_date' END,
                 CASE WHEN shipped IS NULL THEN 'ship_date' END,
                 CASE WHEN amount IS NULL THEN 'sales_amount' END,
                 CASE WHEN units IS NULL THEN 'quantity' END,
                 CASE WHEN rebate IS NULL THEN 'discount' END,
                 CASE WHEN gain IS NULL THEN 'profit' END) AS reject_reasons
FROM parsed_lines
WHERE NOT is_valid
