SELECT ship_mode,
       count(DISTINCT order_id) AS order_count,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
JOIN dim_ship_mode USING (ship_mode_key)
GROUP BY ALL
ORDER BY total_sales DESC, ship_mode
