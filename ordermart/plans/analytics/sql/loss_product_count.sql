SELECT category,
       count(*) AS product_count,
       count(*) FILTER (earned < 0) AS loss_products,
       coalesce(sum(earned) FILTER (earned < 0), 0)::DECIMAL(28, 4) AS total_loss,
       (100 * loss_products / product_count)::DECIMAL(28, 10)::DECIMAL(18, 2) AS loss_share_pct
FROM (SELECT product_key, sum(profit) AS earned FROM fact_sales GROUP BY product_key)
JOIN dim_product USING (product_key)
GROUP BY category
