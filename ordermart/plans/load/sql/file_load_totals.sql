-- uses: lines_bound_by_header as order_export, loadable_lines
SELECT (SELECT count(*) FROM check_file_headers WHERE accepted) AS files_accepted,
       (SELECT count(*) FROM check_file_headers WHERE NOT accepted) AS files_refused,
       (SELECT count(*) FROM parsed_lines WHERE is_valid) AS valid_lines,
       count(*) AS fact_rows,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       avg(discount) AS avg_discount,
       count(DISTINCT order_id) AS order_count,
       (SELECT coalesce(max(greatest(ordered, shipped)) - min(least(ordered, shipped)) + 1, 0)
        FROM parsed_lines WHERE is_valid) AS calendar_days
FROM loadable_lines
