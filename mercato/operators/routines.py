"""The shop's report routines as SQL functions, for analysts who work in SQL.

``register`` makes them available in a session:

    SELECT f_get_product_avg_rating(17);
    SELECT * FROM sp_get_monthly_revenue(2024);
    SELECT y, r.* FROM VALUES (2023), (2024) AS t(y), LATERAL sp_get_monthly_revenue(y) r;

Spark puts a function's query in place of the call, so calls with many arguments become one join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Tables that the routines read, as views with this prefix.
TABLES = ["products", "customers", "orders", "order_items", "reviews"]
PREFIX = "report_"

# Half away from zero, in whole numbers: no step before the last one rounds.
_MEAN = """CAST(CAST((200 * sum(rating) + count(rating)) DIV nullif(2 * count(rating), 0) AS DECIMAL(10, 0)) / 100
  AS DECIMAL(3, 2))"""
_AMOUNT = "CAST(sum(CAST(i.quantity AS DECIMAL(10, 0)) * i.price) AS DECIMAL(38, 2))"

ROUTINES = {
    "f_get_company_avg_rating()": f"""RETURNS DECIMAL(3, 2)
RETURN (SELECT {_MEAN} FROM report_reviews WHERE rating BETWEEN 1 AND 5)""",

    "f_get_product_avg_rating(product BIGINT)": f"""RETURNS DECIMAL(3, 2)
RETURN (SELECT {_MEAN} FROM report_reviews WHERE rating BETWEEN 1 AND 5 AND product_id = product)""",

    "sp_get_total_revenue()": f"""RETURNS DECIMAL(38, 2)
RETURN (SELECT {_AMOUNT} FROM report_order_items i)""",

    "sp_get_monthly_revenue(of_year INT)": f"""RETURNS TABLE (month STRING, monthly_revenue DECIMAL(38, 2))
RETURN SELECT date_format(o.order_date, 'MMMM'), {_AMOUNT}
  FROM report_order_items i JOIN report_orders o ON o.order_id = i.order_id
  WHERE year(o.order_date) = of_year GROUP BY date_format(o.order_date, 'MMMM')""",

    "sp_get_orders_in_month(of_year INT, of_month INT)": """RETURNS BIGINT
RETURN (SELECT count(*) FROM report_orders WHERE year(order_date) = of_year AND month(order_date) = of_month)""",

    "sp_get_orders_by_state()": """RETURNS TABLE (state STRING, order_count BIGINT)
RETURN SELECT c.state, count(*) FROM report_orders o JOIN report_customers c ON c.customer_id = o.customer_id
  GROUP BY c.state""",

    # The window sees one row for each calendar day.
    "sp_calculate_running_sales_total()": f"""RETURNS TABLE (order_date DATE, daily_sales DECIMAL(38, 2), running_total_sales DECIMAL(38, 2))
RETURN SELECT day, sales, CAST(sum(sales) OVER (ORDER BY day) AS DECIMAL(38, 2)) FROM (
  SELECT o.order_date AS day, {_AMOUNT} AS sales FROM report_order_items i JOIN report_orders o ON o.order_id = i.order_id
  WHERE o.order_date IS NOT NULL GROUP BY o.order_date)""",
}

#: Every routine, called with every argument that the data holds.
ALL_CALLS = """
WITH months AS (SELECT DISTINCT year(order_date) AS y, month(order_date) AS m FROM report_orders WHERE order_date IS NOT NULL),
years AS (SELECT DISTINCT y FROM months)
SELECT 'f_get_company_avg_rating' AS routine, '' AS argument, '' AS label, 'avg_rating' AS measure,
       CAST(f_get_company_avg_rating() AS DECIMAL(38, 2)) AS value
UNION ALL
SELECT 'f_get_product_avg_rating', CAST(product_id AS STRING), '', 'avg_rating', f_get_product_avg_rating(product_id)
FROM report_products
UNION ALL
SELECT 'sp_get_total_revenue', '', '', 'total_revenue', sp_get_total_revenue()
UNION ALL
SELECT 'sp_get_monthly_revenue', CAST(y AS STRING), r.month, 'monthly_revenue', r.monthly_revenue
FROM years, LATERAL sp_get_monthly_revenue(y) r
UNION ALL
SELECT 'sp_get_orders_in_month', concat(y, '-', lpad(m, 2, '0')), '', 'total_orders', sp_get_orders_in_month(y, m) FROM months
UNION ALL
SELECT 'sp_get_orders_by_state', '', coalesce(state, ''), 'order_count', order_count FROM sp_get_orders_by_state()
UNION ALL
SELECT 'sp_calculate_running_sales_total', '', CAST(order_date AS STRING), s.measure, s.value
FROM sp_calculate_running_sales_total() LATERAL VIEW
  stack(2, 'daily_sales', daily_sales, 'running_total_sales', running_total_sales) s AS measure, value
"""


def register(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Offer the routines over cleaned ``tables`` in this session."""
    for name in TABLES:
        tables[name].createOrReplaceTempView(PREFIX + name)
    for signature, body in ROUTINES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} {body}")
