SELECT count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       line_count / nullif(order_count, 0) AS lines_per_order,
       max(in_order) AS max_lines,
       count(*) FILTER (product_id IS NOT NULL AND in_pair = 2) AS repeated_pairs,
       count(*) FILTER (product_id IS NOT NULL AND in_pair > 1) AS surplus_lines
FROM (SELECT order_id, product_id,
             row_number() OVER (PARTITION BY order_id) AS in_order,
             row_number() OVER (PARTITION BY order_id, product_id) AS in_pair
      FROM order_export
      WHERE order_id IS NOT NULL)
