WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS orders
    FROM (SELECT DISTINCT order_id, product_key FROM fact_sales)
)
SELECT a.product_key AS product_key_a,
       b.product_key AS product_key_b,
       count(*) AS pair_orders,
       a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM bought) / (a.orders * b.orders) AS lift
FROM bought AS a
JOIN bought AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING count(*) >= 2
