SELECT year_number AS report_year,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT order_id) AS order_count,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS profit_margin_pct
FROM dim_date
LEFT JOIN fact_sales ON order_date_key = date_key
WHERE year_number IN (2016, 2017)
GROUP BY year_number
