SELECT sum(sales_amount)::DECIMAL(28, 4) AS total_sales
FROM fact_sales
