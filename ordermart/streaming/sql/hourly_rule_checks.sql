WITH complete AS (SELECT feed_id FROM order_feed WHERE COLUMNS(*) IS NOT NULL)
SELECT date_trunc('hour', changed_at) AS hour_start,
       count(*) AS message_count,
       count(*) FILTER (feed_id NOT IN (SELECT feed_id FROM complete)) AS incomplete,
       count(*) FILTER (sales_amount <= 0) AS bad_sales,
       count(*) FILTER (quantity < 1) AS bad_quantity,
       count(*) FILTER (discount NOT BETWEEN 0 AND 1) AS bad_discount,
       count(*) FILTER (ship_date < order_date) AS bad_dates,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM dim_customer))
           AS unknown_customers
FROM (SELECT DISTINCT * FROM order_feed)
GROUP BY hour_start
