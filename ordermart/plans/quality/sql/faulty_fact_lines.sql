-- uses: stored_lines
SELECT sales_key, source_row_id, order_id, order_date_key, ship_date_key,
       customer_key, product_key, location_key, ship_mode_key,
       quantity, sales_amount, discount, profit,
       concat_ws('; ',
                 if(customer_id IS NULL, 'Orphan CustomerKey', NULL),
                 if(product_id IS NULL, 'Orphan ProductKey', NULL),
                 if(city IS NULL, 'Orphan LocationKey', NULL),
                 if(ship_mode IS NULL, 'Orphan ShipModeKey', NULL),
                 if(order_date IS NULL, 'Orphan OrderDateKey', NULL),
                 if(ship_date IS NULL, 'Orphan ShipDateKey', NULL),
                 if(sales_amount <= 0, 'Negative or zero Sales', NULL),
                 if(quantity < 1, 'Non-positive Quantity', NULL),
                 if(discount NOT BETWEEN 0 AND 1, 'Discount out of [0,1] range', NULL),
                 if(ship_date < order_date, 'Ship Date before Order Date', NULL)) AS failed_checks
FROM stored_lines
WHERE failed_checks <> ''
