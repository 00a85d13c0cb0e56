SELECT CASE WHEN discount = 0 THEN 'No Discount'
            WHEN discount BETWEEN 0 AND 0.2 THEN 'Low Discount (0-20%)'
            WHEN discount BETWEEN 0 AND 0.4 THEN 'Medium Discount (20-40%)'
            ELSE 'High Discount (>40%)' END AS discount_band,
       count(*) AS line_items,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       (total_profit / line_items)::DECIMAL(28, 10)::DECIMAL(18, 2) AS avg_profit_per_line
FROM fact_sales
GROUP BY discount_band
ORDER BY total_profit DESC, discount_band
