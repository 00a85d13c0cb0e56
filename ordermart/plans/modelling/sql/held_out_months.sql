-- uses: dated_product_lines
SELECT category, latest_year AS year_number, month::INTEGER AS month_number,
       sum(if(is_in_month AND years_back = 0, sales_amount, 0))::DECIMAL(28, 4) AS actual_sales,
       sum(if(is_in_month AND years_back = 1, sales_amount, 0))::DECIMAL(28, 4) AS prior_year_sales
FROM (SELECT *, month = month_number AS is_in_month, latest_year - year_number AS years_back
      FROM (SELECT *, unnest(range(1, 13)) AS month FROM dated_product_lines))
GROUP BY category, latest_year, month
HAVING max(years_back) > 0
