-- uses: parsed_lines
WITH taken AS (SELECT * FROM parsed_lines WHERE is_valid AND is_complete)
SELECT *
FROM (SELECT 'customer' AS key_name, customer_id AS key_value,
             count(DISTINCT (customer_name, segment)) AS version_count, count(*) AS line_count
      FROM taken GROUP BY customer_id
      UNION ALL
      SELECT 'location', concat_ws('|', city, state, postal_code, sales_region),
             count(DISTINCT country), count(*)
      FROM taken GROUP BY city, state, postal_code, sales_region
      UNION ALL
      SELECT 'source_row', row_id::VARCHAR, count(DISTINCT taken), count(*)
      FROM taken GROUP BY row_id)
WHERE version_count > 1
