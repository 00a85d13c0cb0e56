-- uses: candidates
SELECT * FROM (SELECT DISTINCT country, city, state, postal_code, sales_region FROM candidates)
QUALIFY count(*) OVER (PARTITION BY city, state, postal_code, sales_region) = 1
