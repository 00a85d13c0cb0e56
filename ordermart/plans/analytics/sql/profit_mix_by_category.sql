SELECT category,
       count(*) FILTER (profit < 0) AS loss_making_lines,
       count(*) FILTER (profit >= 0 AND profit < 20) AS low_profit_lines,
       count(*) FILTER (profit >= 20) AS high_profit_lines,
       count(*) AS total_lines
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY loss_making_lines DESC, category
