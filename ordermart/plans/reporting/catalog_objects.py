"""Register the performance view and the three reports as catalog objects for SQL users.

They return the same results as the matching functions in ``performance`` and ``reports``::

    USE ordermart;
    SELECT * FROM most_profitable_products(top_n => 5, only_category => 'Technology');
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermart.sources.catalog import quoted_name

_TOTAL_SALES_SQL = "cast(sum(sales_amount) AS decimal(28,4)) AS total_sales"
_TOTAL_PROFIT_SQL = "cast(sum(profit) AS decimal(28,4)) AS total_profit"
_PROFIT_MARGIN_SQL = """
cast(sum(profit) * 100000 div nullif(sum(sales_amount), 0) * 0.001 AS decimal(18,2))
    AS profit_margin_pct"""

_SALES_PERFORMANCE_DDL = """
CREATE OR REPLACE VIEW {db}.sales_performance AS
SELECT year_number AS sales_year, month_number AS sales_month, month_name AS sales_month_name,
       quarter_number AS sales_quarter, category, sub_category,
       count(DISTINCT order_id) AS order_count, sum(quantity) AS total_quantity, {sales},
       try_divide(double(sum(discount * sales_amount)), double(sum(sales_amount)))
           AS weighted_avg_discount,
       {profit}, {margin}
FROM {db}.fact_sales
JOIN {db}.dim_product USING (product_key)
JOIN {db}.dim_date ON date_key = order_date_key
GROUP BY ALL
"""

# Each report's last UNION ALL branch returns no rows; it only raises on an invalid argument.
_YEAR_SUMMARY_DDL = """
CREATE OR REPLACE FUNCTION {db}.year_summary(wanted_year INT) RETURNS TABLE RETURN
SELECT wanted_year AS report_year, *
FROM (SELECT {sales}, {profit}, sum(quantity) AS total_quantity,
             count(DISTINCT order_id) AS order_count, {margin}
      FROM {db}.fact_sales JOIN {db}.dim_date ON date_key = order_date_key
      WHERE year_number = wanted_year AND (order_year = wanted_year OR order_year IS NULL))
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT count(*) AS days FROM {db}.dim_date WHERE year_number = wanted_year)
WHERE if(days > 0, false, raise_error('The calendar has no year ' || wanted_year))
"""

# LIMIT cannot be parameterized, so take the top N per hash bucket and rank only those globally.
_MOST_PROFITABLE_PRODUCTS_DDL = """
CREATE OR REPLACE FUNCTION {db}.most_profitable_products(
    top_n INT DEFAULT 10, only_category STRING DEFAULT NULL) RETURNS TABLE RETURN
WITH per_key AS (
    SELECT product_key, sum(sales_amount) AS sales_amount, sum(profit) AS profit
    FROM {db}.fact_sales
    GROUP BY product_key
), articles AS (
    SELECT product_name, category, sub_category, {sales}, {profit}
    FROM per_key JOIN {db}.dim_product USING (product_key)
    WHERE category = coalesce(only_category, category)
    GROUP BY product_name, category, sub_category
), heats AS (
    SELECT *, row_number() OVER (
        PARTITION BY pmod(xxhash64(product_name, category, sub_category), 256)
        ORDER BY total_profit DESC, product_name, category, sub_category) AS place_in_heat
    FROM articles
), placed AS (
    SELECT * EXCEPT (place_in_heat), row_number() OVER (
        ORDER BY total_profit DESC, product_name, category, sub_category) AS place
    FROM heats
    WHERE place_in_heat <= top_n
)
SELECT * EXCEPT (place) FROM placed WHERE place <= top_n
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL
WHERE if(top_n >= 1, false, raise_error('top_n must be at least 1'))
"""

# Customer ids are unique. LIMIT 1 lets Spark broadcast the row regardless of the dimension's size.
_CUSTOMER_SUMMARY_DDL = """
CREATE OR REPLACE FUNCTION {db}.customer_summary(wanted_id STRING) RETURNS TABLE RETURN
SELECT customer_name, segment, count(DISTINCT order_id) AS total_orders,
       sum(quantity) AS total_quantity, {sales}, {profit}
FROM {db}.fact_sales
JOIN (SELECT * FROM {db}.dim_customer WHERE customer_id = wanted_id LIMIT 1) USING (customer_key)
GROUP BY customer_name, segment
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL
FROM (SELECT count(*) AS accounts FROM {db}.dim_customer WHERE customer_id = wanted_id)
WHERE if(accounts > 0, false, raise_error('There is no customer with the id ' || wanted_id))
"""


def create_view_and_reports(spark: SparkSession, database: str) -> None:
    """Create or replace the view and the reports in a database containing the star schema."""
    fragments = {
        "db": quoted_name(database),
        "sales": _TOTAL_SALES_SQL,
        "profit": _TOTAL_PROFIT_SQL,
        "margin": _PROFIT_MARGIN_SQL,
    }
    for ddl in (
        _SALES_PERFORMANCE_DDL,
        _YEAR_SUMMARY_DDL,
        _MOST_PROFITABLE_PRODUCTS_DDL,
        _CUSTOMER_SUMMARY_DDL,
    ):
        spark.sql(ddl.format(**fragments))
