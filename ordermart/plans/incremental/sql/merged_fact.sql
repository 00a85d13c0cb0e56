-- uses: latest_usable_lines, stored_lines
SELECT source_row_id, order_id, order_date, customer_id, product_id,
       quantity, sales_amount, discount, profit, 'kept' AS merge_action
FROM stored_lines
ANTI JOIN latest_usable_lines ON row_id = source_row_id
UNION ALL
SELECT row_id, order_id, order_date, customer_id, product_id,
       quantity, sales_amount, discount, profit, if(source_row_id IS NULL, 'inserted', 'replaced')
FROM latest_usable_lines
LEFT JOIN (SELECT source_row_id FROM fact_sales) ON source_row_id = row_id
