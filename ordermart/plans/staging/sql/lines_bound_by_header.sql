-- uses: csv_fields, file_headers, check_file_headers
SELECT CASE WHEN regexp_full_match(v[1], ' *[+-]?\d+ *') THEN try_cast(v[1] AS BIGINT) END AS row_id,
       v[2] AS order_id, v[3] AS order_date, v[4] AS ship_date, v[5] AS ship_mode,
       v[6] AS customer_id, v[7] AS customer_name, v[8] AS segment, v[9] AS country,
       v[10] AS city, v[11] AS state, trim(v[12], ' ') AS postal_code, v[13] AS sales_region,
       v[14] AS product_id, v[15] AS category, v[16] AS sub_category, v[17] AS product_name,
       v[18] AS sales_amount, v[19] AS quantity, v[20] AS discount, v[21] AS profit
FROM (SELECT [nullif(fields[list_position(header, r)], '') FOR r IN required] AS v
      FROM csv_fields
      JOIN file_headers USING (file_name)
      JOIN check_file_headers USING (file_name)
      WHERE accepted AND line_no <> 1 AND len(fields) = len(header))
