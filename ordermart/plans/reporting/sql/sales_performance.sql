SELECT year_number AS sales_year,
       month_number AS sales_month,
       month_name AS sales_month_name,
       quarter_number AS sales_quarter,
       category, sub_category,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(discount * sales_amount) / nullif(total_sales, 0) AS weighted_avg_discount,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS profit_margin_pct
FROM fact_sales
JOIN dim_date ON date_key = order_date_key
JOIN dim_product USING (product_key)
GROUP BY year_number, month_number, month_name, quarter_number, category, sub_category
