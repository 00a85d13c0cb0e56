SELECT category,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS profit_margin_pct
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY category
ORDER BY total_sales DESC, category
