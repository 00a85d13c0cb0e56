SELECT 'quantity' AS constraint_name,
       count(*) AS checked_rows,
       count(*) FILTER (quantity < 1) AS violations,
       min(source_row_id) FILTER (quantity < 1) AS first_row_id
FROM fact_sales
UNION ALL
SELECT 'discount', count(*), count(*) FILTER (discount NOT BETWEEN 0 AND 1),
       min(source_row_id) FILTER (discount NOT BETWEEN 0 AND 1)
FROM fact_sales
UNION ALL
SELECT 'sales_amount', count(*), count(*) FILTER (sales_amount < 0),
       min(source_row_id) FILTER (sales_amount < 0)
FROM fact_sales
