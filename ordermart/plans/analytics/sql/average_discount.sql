SELECT avg(discount) AS average_discount
FROM fact_sales
