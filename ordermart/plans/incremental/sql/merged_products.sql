WITH known AS (SELECT product_id, product_name, category, sub_category FROM dim_product),
     seen AS (SELECT product_id, product_name, category, sub_category FROM order_feed)
SELECT *, 'kept' AS merge_action FROM known
UNION ALL
SELECT *, 'inserted'
FROM (SELECT * FROM seen WHERE COLUMNS(*) IS NOT NULL EXCEPT SELECT * FROM known)
