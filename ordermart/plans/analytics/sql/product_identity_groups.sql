WITH RECURSIVE links AS (
    SELECT a.product_key AS here, b.product_key AS there
    FROM dim_product AS a JOIN dim_product AS b USING (product_id)
    UNION
    SELECT a.product_key, b.product_key
    FROM dim_product AS a JOIN dim_product AS b USING (product_name)
), reached AS (
    SELECT product_key, product_key AS other FROM dim_product
    UNION
    SELECT product_key, there FROM reached JOIN links ON here = other
)
SELECT product_key,
       group_key,
       count(*) OVER members AS group_size,
       count(DISTINCT product_id) OVER members AS id_count,
       count(DISTINCT product_name) OVER members AS name_count
FROM (SELECT product_key, min(other) AS group_key FROM reached GROUP BY product_key)
JOIN dim_product USING (product_key)
WINDOW members AS (PARTITION BY group_key)
