SELECT customer_key,
       count(DISTINCT order_id) AS order_count,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       avg(discount) AS avg_discount
FROM fact_sales
SEMI JOIN dim_customer USING (customer_key)
GROUP BY ALL
