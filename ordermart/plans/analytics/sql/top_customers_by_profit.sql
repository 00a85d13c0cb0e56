SELECT customer_name, segment,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY total_profit DESC, customer_name, segment
LIMIT 10
