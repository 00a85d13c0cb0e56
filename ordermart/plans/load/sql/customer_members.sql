-- uses: candidates
SELECT * FROM (SELECT DISTINCT customer_id, customer_name, segment FROM candidates)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
