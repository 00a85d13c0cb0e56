-- uses: typed_order_lines, loadable_lines, product_members
WITH sides AS (
    SELECT (SELECT [count(*), sum(sales_amount)::DECIMAL(24, 4), sum(profit)::DECIMAL(24, 4),
                    sum(quantity)::BIGINT, avg(discount)::DECIMAL(20, 12), count(DISTINCT order_id),
                    count(DISTINCT customer_id), count(DISTINCT product_id)]
            FROM typed_order_lines) AS sent,
           (SELECT [count(*), sum(sales_amount)::DECIMAL(24, 4), sum(profit)::DECIMAL(24, 4),
                    sum(quantity)::BIGINT, avg(discount)::DECIMAL(20, 12), count(DISTINCT order_id),
                    (SELECT count(*) FROM customer_members), (SELECT count(*) FROM product_members)]
            FROM loadable_lines) AS loaded
), metrics AS (
    -- The names of the eight control totals.
    SELECT unnest(['Row Count (FactSales)', 'Total Sales', 'Total Profit', 'Total Quantity',
                   'Average Discount', 'Distinct Orders', 'Distinct Customers',
                   'Distinct Products (natural ProductID count)']) AS metric,
           unnest(sent)::DECIMAL(30, 6) AS source_value,
           unnest(loaded)::DECIMAL(30, 6) AS warehouse_value
    FROM sides
)
SELECT *,
       CASE WHEN metric LIKE 'Distinct Products%'
            THEN if(warehouse_value >= source_value, 'PASS (see note)', 'FAIL')
            WHEN warehouse_value = source_value THEN 'PASS'
            WHEN abs(warehouse_value - source_value) < 0.01 THEN 'PASS (rounding)'
            ELSE 'FAIL' END AS status
FROM metrics
