SELECT customer_name, segment,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales
FROM fact_sales
JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY total_sales DESC, customer_name, segment
LIMIT 10
