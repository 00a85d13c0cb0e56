SELECT unnest(['Negative or zero Sales', 'Non-positive Quantity', 'Discount out of [0,1] range',
               'Ship Date before Order Date']) AS check_name,
       unnest([count(*) FILTER (sales_amount <= 0),
               count(*) FILTER (quantity < 1),
               count(*) FILTER (discount NOT BETWEEN 0 AND 1),
               count(*) FILTER (shipped.full_date < ordered.full_date)]) AS violations
FROM fact_sales
LEFT JOIN dim_date AS ordered ON ordered.date_key = order_date_key
LEFT JOIN dim_date AS shipped ON shipped.date_key = ship_date_key
