SELECT 'Orphan CustomerKey' AS check_name, count(*) AS violations
FROM fact_sales ANTI JOIN dim_customer USING (customer_key)
UNION ALL
SELECT 'Orphan ProductKey', count(*)
FROM fact_sales ANTI JOIN dim_product USING (product_key)
UNION ALL
SELECT 'Orphan LocationKey', count(*)
FROM fact_sales ANTI JOIN dim_location USING (location_key)
UNION ALL
SELECT 'Orphan ShipModeKey', count(*)
FROM fact_sales ANTI JOIN dim_ship_mode USING (ship_mode_key)
UNION ALL
SELECT 'Orphan OrderDateKey', count(*)
FROM fact_sales ANTI JOIN dim_date ON date_key = order_date_key
UNION ALL
SELECT 'Orphan ShipDateKey', count(*)
FROM fact_sales ANTI JOIN dim_date ON date_key = ship_date_key
