SELECT year_number,
       (sum(sales_amount) / count(DISTINCT order_id))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS avg_order_value
FROM fact_sales
JOIN dim_date ON date_key = order_date_key
GROUP BY ALL
ORDER BY year_number
