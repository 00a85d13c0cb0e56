-- uses: candidates, customer_members, location_members
SELECT row_id AS source_row_id,
       order_id, ordered AS order_date, shipped AS ship_date, ship_mode,
       customer_id, customer_name, segment,
       country, city, state, postal_code, sales_region,
       product_id, category, sub_category, product_name,
       amount AS sales_amount, units AS quantity, rebate AS discount, gain AS profit
FROM (SELECT * FROM candidates QUALIFY count(*) OVER (PARTITION BY row_id) = 1)
SEMI JOIN customer_members USING (customer_id)
SEMI JOIN location_members USING (city, state, postal_code, sales_region)
WHERE units >= 1 AND amount >= 0 AND rebate BETWEEN 0 AND 1
