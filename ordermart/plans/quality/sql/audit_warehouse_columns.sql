-- uses: length_limits
WITH cells AS (
    SELECT 'fact_sales' AS table_name, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM fact_sales
          UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'dim_customer' AS table_name, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM dim_customer
          UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'dim_product' AS table_name, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM dim_product
          UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'dim_location' AS table_name, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM dim_location
          UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'dim_ship_mode' AS table_name, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM dim_ship_mode
          UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
    UNION ALL
    SELECT 'dim_date' AS table_name, *
    FROM (SELECT true AS is_row, COLUMNS(*)::VARCHAR FROM dim_date
          UNION ALL BY NAME SELECT false AS is_row)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
)
SELECT table_name, cells.column_name, max_allowed,
       count(*) FILTER (is_row AND cell IS NULL) AS null_rows,
       count(*) FILTER (length(cell) > max_allowed) AS too_long_rows,
       max(length(cell)) FILTER (max_allowed IS NOT NULL)::INTEGER AS longest
FROM cells
LEFT JOIN length_limits AS limits
       ON limits.column_name = cells.column_name
      AND cells.column_name NOT IN ('quantity', 'sales_amount', 'discount', 'profit')
GROUP BY ALL
