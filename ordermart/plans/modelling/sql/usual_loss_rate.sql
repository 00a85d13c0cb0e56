-- uses: dated_product_lines
SELECT avg((profit < 0)::INTEGER) AS loss_rate
FROM dated_product_lines
WHERE year_number < latest_year
