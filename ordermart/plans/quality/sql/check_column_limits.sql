-- uses: length_limits, export_cells
SELECT column_name, max_allowed,
       (SELECT count(*) FROM order_export) - count(cell) AS null_rows,
       count(*) FILTER (length(cell) > max_allowed) AS too_long_rows,
       max(length(cell))::INTEGER AS longest
FROM length_limits
LEFT JOIN export_cells USING (column_name)
GROUP BY column_name, max_allowed
