-- uses: export_cells
SELECT column_name,
       first(cell ORDER BY uses DESC, cell) AS usual_spelling,
       count(*) AS spelling_count,
       sum(uses)::BIGINT AS line_count,
       line_count - max(uses) AS variant_lines
FROM (SELECT column_name, cell, count(*) AS uses FROM export_cells GROUP BY ALL)
WHERE column_name IN ('ship_mode', 'customer_id', 'customer_name', 'segment', 'city', 'state',
                      'postal_code', 'category', 'sub_category', 'product_name')
GROUP BY column_name, lower(rtrim(cell, ' '))
HAVING spelling_count > 1
