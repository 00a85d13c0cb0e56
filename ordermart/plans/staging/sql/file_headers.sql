-- uses: csv_fields
SELECT file_name,
       coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
       count(*) FILTER (line_no <> 1) AS data_lines,
       -- The headers that every file must have.
       ['Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID',
        'Customer Name', 'Segment', 'Country', 'City', 'State', 'Postal Code', 'Region',
        'Product ID', 'Category', 'Sub-Category', 'Product Name', 'Sales', 'Quantity', 'Discount',
        'Profit'] AS required
FROM csv_fields
GROUP BY file_name
