SELECT entity, entity_id,
       count(DISTINCT name) AS name_count,
       count(*) AS line_count,
       min(name) AS min_name,
       max(name) AS max_name
FROM (SELECT 'product' AS entity, product_id AS entity_id, product_name AS name FROM order_export
      UNION ALL
      SELECT 'customer', customer_id, customer_name FROM order_export)
WHERE entity_id IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
HAVING name_count > 1
