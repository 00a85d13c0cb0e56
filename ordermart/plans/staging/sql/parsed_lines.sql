-- Every staged line, with its dates and measures as far as they can be read.
SELECT * EXCLUDE (any_order_day, any_ship_day),
       CASE WHEN year(any_order_day) >= 1 THEN any_order_day END AS ordered,
       CASE WHEN year(any_ship_day) >= 1 THEN any_ship_day END AS shipped,
       ordered IS NOT NULL AND shipped IS NOT NULL AND amount IS NOT NULL AND units IS NOT NULL
           AND rebate IS NOT NULL AND gain IS NOT NULL AS is_valid
FROM (SELECT *,
             list_count([row_id::VARCHAR, *COLUMNS(* EXCLUDE (row_id))]) = 21 AS is_complete,
             CASE WHEN regexp_full_match(order_date, ' *\d{4}-\d\d-\d\d *')
                  THEN try_strptime(trim(order_date, ' '), '%Y-%m-%d')
                  WHEN regexp_full_match(order_date, ' *\d\d?/\d\d?/\d{4} *')
                  THEN try_strptime(trim(order_date, ' '), '%m/%d/%Y') END::DATE AS any_order_day,
             CASE WHEN regexp_full_match(ship_date, ' *\d{4}-\d\d-\d\d *')
                  THEN try_strptime(trim(ship_date, ' '), '%Y-%m-%d')
                  WHEN regexp_full_match(ship_date, ' *\d\d?/\d\d?/\d{4} *')
                  THEN try_strptime(trim(ship_date, ' '), '%m/%d/%Y') END::DATE AS any_ship_day,
             CASE WHEN regexp_full_match(sales_amount, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                  THEN try_cast(sales_amount AS DECIMAL(12, 4)) END AS amount,
             CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
                  THEN try_cast(quantity AS INTEGER) END AS units,
             CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                  THEN try_cast(discount AS DECIMAL(5, 4)) END AS rebate,
             CASE WHEN regexp_full_match(profit, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                  THEN try_cast(profit AS DECIMAL(12, 4)) END AS gain
      FROM order_export)
