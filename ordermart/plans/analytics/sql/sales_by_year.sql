SELECT year_number,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity
FROM fact_sales
JOIN dim_date ON date_key = order_date_key
GROUP BY ALL
ORDER BY year_number
