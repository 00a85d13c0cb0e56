-- uses: latest_usable_lines, stored_lines
WITH current_lines AS (
    SELECT year_number AS sales_year, month_number AS sales_month, category, sub_category,
           order_id, quantity, sales_amount, profit
    FROM stored_lines
    ANTI JOIN latest_usable_lines ON row_id = source_row_id
    WHERE year_number IS NOT NULL AND category IS NOT NULL
    UNION ALL
    SELECT year(order_date)::INTEGER, month(order_date)::INTEGER, category, sub_category,
           order_id, quantity, sales_amount, profit
    FROM latest_usable_lines
)
SELECT sales_year, sales_month, category, sub_category,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit
FROM current_lines
GROUP BY ALL
