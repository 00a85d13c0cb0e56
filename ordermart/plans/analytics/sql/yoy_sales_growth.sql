-- uses: sales_by_year
SELECT year_number, total_sales,
       lag(total_sales) OVER (ORDER BY year_number) AS prior_year_sales,
       (100 * (total_sales - prior_year_sales) / nullif(prior_year_sales, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS yoy_growth_pct
FROM sales_by_year
ORDER BY year_number
