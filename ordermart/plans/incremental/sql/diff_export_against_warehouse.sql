-- uses: parsed_lines, stored_lines
WITH offered AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) > 1 AS is_conflict
    FROM (SELECT DISTINCT * FROM parsed_lines WHERE is_valid AND row_id IS NOT NULL)
)
SELECT DISTINCT row_id,
       CASE WHEN is_conflict THEN 'conflict'
            WHEN s.sales_key IS NULL THEN 'new'
            WHEN o.order_id = s.order_id AND ordered = s.order_date AND shipped = s.ship_date
                 AND o.ship_mode = s.ship_mode AND o.customer_id = s.customer_id
                 AND o.city = s.city AND o.state = s.state AND o.postal_code = s.postal_code
                 AND o.sales_region = s.sales_region AND o.product_id = s.product_id
                 AND o.category = s.category AND o.sub_category = s.sub_category
                 AND o.product_name = s.product_name AND amount = s.sales_amount
                 AND units = s.quantity AND rebate = s.discount AND gain = s.profit
            THEN 'unchanged'
            ELSE 'changed' END AS change_kind,
       if(is_conflict, NULL, amount - coalesce(s.sales_amount, 0))::DECIMAL(28, 4) AS sales_delta,
       if(is_conflict, NULL, gain - coalesce(s.profit, 0))::DECIMAL(28, 4) AS profit_delta
FROM offered AS o
LEFT JOIN stored_lines AS s ON s.source_row_id = o.row_id
