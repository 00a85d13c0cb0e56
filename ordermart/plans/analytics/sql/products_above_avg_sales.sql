SELECT product_name, category,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY ALL
HAVING total_sales * (SELECT count(DISTINCT product_key) FROM fact_sales)
     > (SELECT sum(sales_amount) FROM fact_sales)
ORDER BY total_sales DESC, product_name, category
