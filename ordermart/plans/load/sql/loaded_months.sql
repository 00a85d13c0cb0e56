-- uses: loadable_lines
SELECT year(order_date)::INTEGER AS year_number,
       month(order_date)::INTEGER AS month_number,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM loadable_lines
GROUP BY ALL
