SELECT sum(profit)::DECIMAL(28, 4) AS total_profit
FROM fact_sales
