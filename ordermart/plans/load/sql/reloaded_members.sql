-- uses: customer_members, product_members, location_members, ship_mode_members, calendar_days
WITH stored AS (
    SELECT 'dim_customer' AS table_name, customer_key AS key, [customer_id] AS identity,
           [customer_name, segment] AS description
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', product_key, [product_id, product_name, category, sub_category], []
    FROM dim_product
    UNION ALL
    SELECT 'dim_location', location_key, [city, state, postal_code, sales_region], [country]
    FROM dim_location
    UNION ALL
    SELECT 'dim_ship_mode', ship_mode_key, [ship_mode], [] FROM dim_ship_mode
), exported AS (
    SELECT 'dim_customer' AS table_name, [customer_id] AS identity,
           [customer_name, segment] AS offered
    FROM customer_members
    UNION ALL
    SELECT 'dim_product', [product_id, product_name, category, sub_category], []
    FROM product_members
    UNION ALL
    SELECT 'dim_location', [city, state, postal_code, sales_region], [country] FROM location_members
    UNION ALL
    SELECT 'dim_ship_mode', [ship_mode], [] FROM ship_mode_members
), uses AS (
    SELECT sales_key,
           unnest(['dim_customer', 'dim_product', 'dim_location', 'dim_ship_mode', 'dim_date',
                   'dim_date']) AS table_name,
           unnest([customer_key, product_key, location_key, ship_mode_key, order_date_key,
                   ship_date_key]) AS key
    FROM fact_sales
), all_days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
               AS full_date
    FROM (SELECT full_date FROM dim_date UNION ALL SELECT full_date FROM calendar_days)
), judged AS (
    SELECT table_name, key,
           CASE WHEN key IS NULL THEN 'inserted'
                WHEN offered = description THEN 'kept'
                WHEN offered IS NOT NULL THEN 'updated'
                WHEN is_used THEN 'held'
                ELSE 'deleted' END AS merge_action
    FROM stored
    FULL JOIN exported USING (table_name, identity)
    LEFT JOIN (SELECT DISTINCT table_name, key, true AS is_used FROM uses) USING (table_name, key)
    UNION ALL
    SELECT 'dim_date', date_key, 'kept' FROM dim_date
    UNION ALL
    SELECT 'dim_date', if(key IN (SELECT date_key FROM dim_date), NULL, key), 'inserted'
    FROM (SELECT strftime(full_date, '%Y%m%d')::BIGINT AS key
          FROM all_days ANTI JOIN dim_date USING (full_date))
)
SELECT table_name, merge_action, member_count, count(DISTINCT sales_key) AS line_count
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, merge_action) AS member_count FROM judged)
LEFT JOIN uses USING (table_name, key)
GROUP BY ALL
