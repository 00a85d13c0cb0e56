SELECT product_key, category, sub_category, product_name,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       CASE WHEN total_profit >= 50 THEN 'High Profit'
            WHEN total_profit >= 0 THEN 'Low Profit'
            ELSE 'Loss' END AS profit_class,
       rank() OVER (PARTITION BY category ORDER BY total_profit DESC)::INTEGER AS profit_rank
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY product_key, category, sub_category, product_name
QUALIFY profit_rank <= 3
ORDER BY category, profit_rank, product_key
