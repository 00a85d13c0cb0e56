WITH counted (table_name, row_count, "primary", "natural") AS (
    SELECT 'fact_sales', count(*), count(DISTINCT sales_key),
           count(DISTINCT source_row_id)
    FROM fact_sales
    UNION ALL
    SELECT 'dim_customer', count(*), count(DISTINCT customer_key),
           count(DISTINCT lower(rtrim(customer_id, ' ')))
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), count(DISTINCT product_key),
           count(DISTINCT (lower(rtrim(product_id, ' ')), lower(rtrim(product_name, ' ')),
                           lower(rtrim(category, ' ')), lower(rtrim(sub_category, ' '))))
    FROM dim_product
    UNION ALL
    SELECT 'dim_location', count(*), count(DISTINCT location_key),
           count(DISTINCT (lower(rtrim(city, ' ')), lower(rtrim(state, ' ')),
                           lower(rtrim(postal_code, ' ')), lower(rtrim(sales_region, ' '))))
    FROM dim_location
    UNION ALL
    SELECT 'dim_ship_mode', count(*), count(DISTINCT ship_mode_key),
           count(DISTINCT lower(rtrim(ship_mode, ' ')))
    FROM dim_ship_mode
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT date_key),
           count(DISTINCT full_date)
    FROM dim_date
)
SELECT table_name, key_kind, row_count, distinct_keys,
       row_count - distinct_keys AS surplus_rows,
       if(surplus_rows = 0, 'PASS', 'FAIL') AS status
FROM counted UNPIVOT (distinct_keys FOR key_kind IN ("primary", "natural"))
