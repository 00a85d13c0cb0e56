SELECT category, measure_name, list_sort(list(value)) AS sorted_values
FROM (SELECT category,
             unnest(['quantity', 'sales_amount', 'discount', 'profit']) AS measure_name,
             unnest([quantity, sales_amount, discount, profit]::DECIMAL(14, 4)[]) AS value
      FROM fact_sales
      JOIN dim_product USING (product_key))
GROUP BY ALL
