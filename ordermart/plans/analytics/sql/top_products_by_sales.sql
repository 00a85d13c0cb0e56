SELECT product_name, category, sub_category,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY total_sales DESC, product_name, category, sub_category
LIMIT 10
