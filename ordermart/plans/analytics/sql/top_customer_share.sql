SELECT count(*) AS customer_count,
       sum(bought)::DECIMAL(28, 4) AS total_sales,
       sum(bought) FILTER (place <= 10)::DECIMAL(28, 4) AS top10_sales,
       (100 * top10_sales / nullif(total_sales, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS top10_share_pct
FROM (SELECT sum(sales_amount) AS bought, row_number() OVER (ORDER BY bought DESC) AS place
      FROM fact_sales
      JOIN dim_customer USING (customer_key)
      GROUP BY customer_name, segment)
