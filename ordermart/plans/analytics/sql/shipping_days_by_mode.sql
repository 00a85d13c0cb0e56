SELECT ship_mode,
       avg(shipped.full_date - ordered.full_date) AS avg_shipping_days
FROM fact_sales
JOIN dim_ship_mode USING (ship_mode_key)
JOIN dim_date AS ordered ON ordered.date_key = order_date_key
JOIN dim_date AS shipped ON shipped.date_key = ship_date_key
GROUP BY ALL
ORDER BY avg_shipping_days, ship_mode
