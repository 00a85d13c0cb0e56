WITH deliveries AS (
    SELECT unnest([1, 2, 3]) AS delivery_no
), applied AS (
    SELECT *, 1 + (changed_at >= '2017-02-01')::INT + (changed_at >= '2017-03-01')::INT AS arrival
    FROM (SELECT * FROM order_feed WHERE COLUMNS(*) IS NOT NULL)
    WHERE quantity >= 1 AND sales_amount >= 0 AND discount BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY row_id, arrival ORDER BY changed_at DESC, feed_id DESC) = 1
), so_far AS (
    SELECT *, count(*) OVER (PARTITION BY delivery_no, row_id) AS versions,
           max(arrival) OVER (PARTITION BY delivery_no, row_id) = arrival AS is_latest
    FROM applied JOIN deliveries ON arrival <= delivery_no
), new_days AS (
    SELECT delivery_no, full_date, strftime(full_date, '%Y%m%d')::BIGINT AS date_key
    FROM (SELECT delivery_no,
                 unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date
          FROM (SELECT delivery_no, unnest([order_date, ship_date]) AS day FROM so_far
                UNION ALL SELECT unnest([1, 2, 3]), full_date FROM dim_date)
          GROUP BY delivery_no)
    ANTI JOIN dim_date USING (full_date)
), days AS (
    SELECT unnest([1, 2, 3]) AS delivery_no, date_key, year_number * 100 + month_number AS period
    FROM dim_date
    UNION ALL
    SELECT delivery_no, date_key, date_key // 100 FROM new_days ANTI JOIN dim_date USING (date_key)
), lines AS (
    SELECT fact.delivery_no, NULL AS action, ordered.period, category, sub_category, sales_amount,
           profit,
           (ordered.period + shipped.period IS NULL OR category IS NULL
            OR customer_key NOT IN (SELECT customer_key FROM dim_customer)
            OR location_key NOT IN (SELECT location_key FROM dim_location)
            OR ship_mode_key NOT IN (SELECT ship_mode_key FROM dim_ship_mode)) AS is_orphan
    FROM (SELECT *, source_row_id AS row_id, unnest([1, 2, 3]) AS delivery_no FROM fact_sales) fact
    ANTI JOIN so_far USING (delivery_no, row_id)
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN days ordered
        ON ordered.delivery_no = fact.delivery_no AND ordered.date_key = order_date_key
    LEFT JOIN days shipped
        ON shipped.delivery_no = fact.delivery_no AND shipped.date_key = ship_date_key
    UNION ALL
    SELECT delivery_no,
           CASE WHEN arrival < delivery_no THEN NULL
                WHEN versions > 1 OR row_id IN (SELECT source_row_id FROM fact_sales)
                    THEN 'replaced'
                ELSE 'inserted' END,
           year(order_date) * 100 + month(order_date), category, sub_category, sales_amount, profit,
           false
    FROM so_far WHERE is_latest
)
SELECT delivery_no,
       count(*) FILTER (action = 'inserted') AS inserted_lines,
       count(*) FILTER (action = 'replaced') AS replaced_lines,
       count(profit) AS fact_rows,
       count(*) FILTER (is_orphan) AS orphan_lines,
       count(DISTINCT (period, category, sub_category)) FILTER (counts) AS monthly_rows,
       (sum(sales_amount) FILTER (counts))::DECIMAL(28, 4) AS total_sales,
       (sum(profit) FILTER (counts))::DECIMAL(28, 4) AS total_profit
FROM deliveries
LEFT JOIN (SELECT *, period IS NOT NULL AND category IS NOT NULL AS counts FROM lines)
    USING (delivery_no)
GROUP BY delivery_no
