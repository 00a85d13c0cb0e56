SELECT count(DISTINCT order_id) AS total_orders,
       sum(sales_amount)::DECIMAL(28, 4) AS total_sales,
       sum(profit)::DECIMAL(28, 4) AS total_profit,
       sum(quantity)::BIGINT AS total_quantity,
       avg(discount) AS average_discount,
       (100 * total_profit / nullif(total_sales, 0))::DECIMAL(28, 10)::DECIMAL(18, 2)
           AS profit_margin_pct
FROM fact_sales
