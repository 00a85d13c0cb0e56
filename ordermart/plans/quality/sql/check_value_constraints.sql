-- uses: parsed_lines
SELECT 'quantity' AS constraint_name,
       count(*) AS checked_rows,
       count(*) FILTER (units < 1) AS violations,
       min(row_id) FILTER (units < 1) AS first_row_id
FROM parsed_lines WHERE is_valid
UNION ALL
SELECT 'discount', count(*), count(*) FILTER (rebate NOT BETWEEN 0 AND 1),
       min(row_id) FILTER (rebate NOT BETWEEN 0 AND 1)
FROM parsed_lines WHERE is_valid
UNION ALL
SELECT 'sales_amount', count(*), count(*) FILTER (amount < 0),
       min(row_id) FILTER (amount < 0)
FROM parsed_lines WHERE is_valid
