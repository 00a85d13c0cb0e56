SELECT city, state,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales
FROM fact_sales
JOIN dim_location USING (location_key)
GROUP BY ALL
ORDER BY total_sales DESC, city, state
LIMIT 10
