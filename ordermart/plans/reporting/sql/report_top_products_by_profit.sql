SELECT product_name, category, sub_category,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
JOIN dim_product USING (product_key)
WHERE category = 'Technology'
GROUP BY ALL
ORDER BY total_profit DESC, product_name, category, sub_category
LIMIT 10
