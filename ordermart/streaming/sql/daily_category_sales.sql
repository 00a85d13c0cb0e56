-- uses: current_order_lines
SELECT order_date, category,
       count(*) AS line_count,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM current_order_lines
WHERE order_date IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
