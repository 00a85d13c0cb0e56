-- uses: yoy_sales_growth
SELECT *,
       (100 * (last_year_sales - first_year_sales) / nullif(first_year_sales, 0))
           ::DECIMAL(28, 10)::DECIMAL(18, 2) AS growth_pct,
       (SELECT year_number FROM yoy_sales_growth WHERE prior_year_sales IS NOT NULL
        ORDER BY total_sales - prior_year_sales DESC, year_number LIMIT 1) AS largest_jump_year,
       (SELECT max(total_sales - prior_year_sales)::DECIMAL(28, 4) FROM yoy_sales_growth)
           AS largest_jump
FROM (SELECT min(year_number) AS first_year,
             max(year_number) AS last_year,
             arg_min(total_sales, year_number) AS first_year_sales,
             arg_max(total_sales, year_number) AS last_year_sales
      FROM yoy_sales_growth
      HAVING count(*) > 0)
