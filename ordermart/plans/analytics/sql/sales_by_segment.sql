SELECT segment,
       count(DISTINCT order_id) AS order_count,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       (100 * total_sales / nullif(sum(total_sales) OVER (), 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS sales_share_pct
FROM fact_sales
JOIN dim_customer USING (customer_key)
GROUP BY segment
ORDER BY total_sales DESC, segment
