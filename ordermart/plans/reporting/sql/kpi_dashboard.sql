WITH panels AS (
    SELECT 'total' AS panel, 'all' AS member_name, f.* FROM fact_sales AS f
    UNION ALL
    SELECT 'year', year_number::VARCHAR, f.*
    FROM fact_sales AS f JOIN dim_date ON date_key = order_date_key
    UNION ALL
    SELECT 'category', category, f.* FROM fact_sales AS f JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'segment', segment, f.* FROM fact_sales AS f JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'state', state, f.* FROM fact_sales AS f JOIN dim_location USING (location_key)
    UNION ALL
    SELECT 'ship_mode', ship_mode, f.* FROM fact_sales AS f JOIN dim_ship_mode USING (ship_mode_key)
)
SELECT panel, member_name,
       count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS total_quantity,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS profit_margin_pct
FROM panels
GROUP BY panel, member_name
