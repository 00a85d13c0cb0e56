-- uses: export_cells
SELECT column_name,
       cell AS column_value,
       count(*) AS line_count,
       (100 * count(*) / (SELECT count(*) FROM order_export))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS share_pct
FROM export_cells
WHERE column_name IN ('ship_mode', 'segment', 'category', 'sub_category', 'country',
                      'sales_region', 'state', 'city')
GROUP BY column_name, cell
