SELECT customer_key, customer_name, segment,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       avg(total_sales) OVER () AS avg_customer_sales
FROM fact_sales
JOIN dim_customer USING (customer_key)
GROUP BY customer_key, customer_name, segment
QUALIFY total_sales * count(*) OVER () > sum(total_sales) OVER ()
ORDER BY total_sales DESC, customer_key
