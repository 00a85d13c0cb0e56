SELECT customer_id, customer_name, segment,
       count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
JOIN dim_customer USING (customer_key)
GROUP BY customer_key, customer_id, customer_name, segment
