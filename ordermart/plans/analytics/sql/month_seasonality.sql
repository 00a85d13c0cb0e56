SELECT year_number, month_number,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       rank() OVER (PARTITION BY year_number ORDER BY total_sales DESC)::INTEGER AS sales_rank,
       sales_rank = 1 AS is_peak,
       rank() OVER (PARTITION BY year_number ORDER BY total_sales) = 1 AS is_trough,
       total_sales > 0 AND total_profit < 0 AS is_loss_month
FROM fact_sales
JOIN dim_date ON date_key = order_date_key
GROUP BY year_number, month_number
ORDER BY year_number, month_number
