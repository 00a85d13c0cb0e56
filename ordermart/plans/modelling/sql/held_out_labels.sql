-- uses: dated_product_lines
SELECT sales_key, profit < 0 AS is_loss FROM dated_product_lines WHERE year_number = latest_year
