-- uses: dated_product_lines
SELECT period_label, category, count(*) AS line_count,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers
FROM (SELECT *,
             unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) AS period_label
      FROM dated_product_lines)
GROUP BY ALL
