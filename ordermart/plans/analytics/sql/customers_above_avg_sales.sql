SELECT customer_name, segment,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales
FROM fact_sales
JOIN dim_customer USING (customer_key)
GROUP BY ALL
HAVING total_sales * (SELECT count(DISTINCT customer_key) FROM fact_sales)
     > (SELECT sum(sales_amount) FROM fact_sales)
ORDER BY total_sales DESC, customer_name, segment
