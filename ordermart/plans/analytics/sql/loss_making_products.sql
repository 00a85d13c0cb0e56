SELECT product_name, category, sub_category,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY ALL
HAVING total_profit < 0
ORDER BY total_profit, product_name, category, sub_category
LIMIT 10
