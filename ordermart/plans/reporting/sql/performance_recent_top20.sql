-- uses: sales_performance
SELECT *
FROM sales_performance
ORDER BY sales_year DESC, sales_month DESC, total_sales DESC,
         category, sub_category, sales_month_name, sales_quarter
LIMIT 20
