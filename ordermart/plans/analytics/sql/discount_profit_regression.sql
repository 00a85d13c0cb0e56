SELECT category, sub_category,
       count(*) AS line_count,
       CASE WHEN min(discount) = max(discount) THEN NULL
            WHEN min(profit) = max(profit) THEN 0
            ELSE regr_slope(profit, discount) END AS slope,
       avg(profit) - slope * avg(discount) AS intercept,
       CASE WHEN min(discount) < max(discount) AND min(profit) < max(profit)
            THEN corr(profit, discount) END AS correlation,
       CASE WHEN correlation < 0 THEN -intercept / slope END AS break_even_discount
FROM fact_sales
JOIN dim_product USING (product_key)
GROUP BY category, sub_category
