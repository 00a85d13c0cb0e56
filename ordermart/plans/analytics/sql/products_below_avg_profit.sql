SELECT product_name, category, sub_category,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY ALL
HAVING total_profit * (SELECT count(*) FROM fact_sales) < (SELECT sum(profit) FROM fact_sales)
ORDER BY total_profit, product_name, category, sub_category
