SELECT *, max(year_number) OVER () AS latest_year
FROM fact_sales
JOIN dim_product USING (product_key)
JOIN dim_date ON date_key = order_date_key
