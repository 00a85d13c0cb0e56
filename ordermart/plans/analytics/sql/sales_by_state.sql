SELECT state,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       (100 * total_sales / nullif(sum(total_sales) OVER (), 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS sales_share_pct,
       total_profit < 0 AS is_net_loss
FROM fact_sales
JOIN dim_location USING (location_key)
GROUP BY state
ORDER BY total_sales DESC, state
