"""Sales, customer, supplier and rating reports over the core tables.

Every function takes core tables (DataFrames) and returns a DataFrame.
"Revenue" is always the exact sum of quantity x unit price over order items.

Joins against the order and customer tables are preceded by an aggregation of
the items per order (and of orders per customer where the report allows), so
that hot keys such as the best-selling product or the reseller customer are
reduced map-side before any shuffle on those keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.money import TOTAL, exact_sum, line_amount
from mercato.functions.ratings import exact_mean
from mercato.operators.cleaning import with_core_sql

MONTH_FORMAT = "MMMM"


def _year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def order_revenue(items: DataFrame) -> DataFrame:
    """Per order: item lines, units and exact revenue."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        exact_sum(line_amount()).alias("revenue"),
    )


def company_avg_rating(reviews: DataFrame) -> DataFrame:
    """One row: the mean of all ratings 1 to 5, rounded to 2 places."""
    return reviews.where(F.col("rating").between(1, 5)).agg(
        exact_mean(F.col("rating"), 2, 3).alias("avg_rating")
    )


def rating_per_product(reviews: DataFrame) -> DataFrame:
    """Per product in reviews: mean of ratings 1 to 5 (2 places)."""
    return (
        reviews.where(F.col("rating").between(1, 5))
        .groupBy("product_id")
        .agg(exact_mean(F.col("rating"), 2, 3).alias("avg_rating"))
    )


def product_avg_rating(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every product with its mean rating; null without rated reviews."""
    return products.select("product_id").join(rating_per_product(reviews), "product_id", "left")


def total_revenue(items: DataFrame) -> DataFrame:
    return items.agg(exact_sum(line_amount()).alias("total_revenue"))


def _dated_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    return order_revenue(items).join(
        orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date"),
        "order_id",
    )


def monthly_revenue(orders: DataFrame, items: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue per month of one year, in calendar order, by English month name."""
    start, end = _year_range(year)
    dated = orders.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return (
        order_revenue(items).join(dated.select("order_id", "order_date"), "order_id")
        .groupBy(F.month("order_date").alias("_m"),
                 F.date_format("order_date", MONTH_FORMAT).alias("month"))
        .agg(F.sum("revenue").cast(TOTAL).alias("monthly_revenue"))
        .orderBy("_m")
        .select("month", "monthly_revenue")
    )


def orders_in_month(orders: DataFrame, year: int = 2024, month: int = 3) -> DataFrame:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return orders.where(
        (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))
    ).agg(F.count(F.lit(1)).alias("total_orders"))


def orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_customer.join(customers.select("customer_id", "state"), "customer_id")
        .groupBy("state")
        .agg(F.sum("n").cast("long").alias("order_count"))
        .orderBy(F.desc("order_count"), F.asc("state"))
    )


def product_catalog(products: DataFrame, categories: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products of known categories with category name and current rating."""
    return (
        products.join(categories, "category_id")
        .join(rating_per_product(reviews), "product_id", "left")
        .select("product_id", "product_name", "price", "category_name",
                F.col("avg_rating").alias("current_rating"))
    )


def lookup_by_key(products: DataFrame, categories: DataFrame, keys: DataFrame) -> DataFrame:
    """Products, with their category's name, whose product_id is among ``keys``."""
    return (
        products.join(keys.select("product_id").distinct(), "product_id", "left_semi")
        .join(categories, "category_id")
        .select("product_id", "product_name", "price", "category_name")
    )


def sales_and_reviews_summary(products: DataFrame, categories: DataFrame, items: DataFrame,
                              reviews: DataFrame) -> DataFrame:
    """Units sold and mean rating per product of a known category.

    total_quantity_sold reproduces the figure of a join of items with reviews,
    units multiplied by the review count; units_sold is the true sum.
    """
    units = items.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_sold"))
    review_stats = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        exact_mean(F.col("rating"), 4, 7).alias("current_rating"),
    )
    return (
        products.join(categories, "category_id")
        .join(units, "product_id", "left")
        .join(review_stats, "product_id", "left")
        .select(
            "product_id", "product_name", "category_name",
            (F.col("units_sold") * F.greatest(F.lit(1), F.coalesce("review_rows", F.lit(0))))
            .cast("long").alias("total_quantity_sold"),
            "units_sold", "current_rating",
        )
        .orderBy(F.desc_nulls_last("total_quantity_sold"), "product_id")
    )


def supplier_performance(reviews: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    product_supplier = products.select("product_id", "product_name", "supplier_id").join(
        suppliers.select("supplier_id", "supplier_name"), "supplier_id"
    )
    return (
        reviews.join(product_supplier, "product_id")
        .select("review_id", "supplier_name", "product_name", "rating", "review_text", "review_date")
        .orderBy("supplier_name", "product_name", F.desc_nulls_last("review_date"), "review_id")
    )


def customer_value_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Buying customers with item-line count, distinct orders and spend."""
    per_customer = (
        order_revenue(items).join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("lines").cast("long").alias("total_orders"),
             F.count(F.lit(1)).alias("distinct_orders"),
             F.sum("revenue").cast(TOTAL).alias("total_spent"))
    )
    return (
        customers.select("customer_id", "first_name", "last_name", "email")
        .join(per_customer, "customer_id")
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def customer_order_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        orders.join(customers.select("customer_id", "first_name"), "customer_id")
        .select("customer_id", "first_name", "order_id", "order_date", "total_amount")
        .orderBy("customer_id", F.desc_nulls_last("order_date"), "order_id")
    )


def order_dashboard(customers: DataFrame, orders: DataFrame) -> DataFrame:
    return orders.join(
        customers.select("customer_id", "first_name", "last_name", "city", "state"), "customer_id"
    ).select(
        "order_id", "order_date", "total_amount",
        F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"),
        "city", "state",
    )


def geographic_sales(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    per_customer = (
        order_revenue(items).join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer.join(customers.select("customer_id", "state", "city"), "customer_id")
        .groupBy("state", "city")
        .agg(F.sum("n_orders").cast("long").alias("number_of_orders"),
             F.sum("revenue").cast(TOTAL).alias("total_revenue"))
        .orderBy("state", F.desc("total_revenue"), "city")
    )


def running_sales_total(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Daily revenue and its running total.

    The window has no partition key but sees one row per calendar day, so its
    size is bounded by the calendar, not by the data.
    """
    daily = (
        _dated_revenue(orders, items)
        .groupBy("order_date")
        .agg(F.sum("revenue").cast(TOTAL).alias("daily_sales"))
    )
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_total_sales", F.sum("daily_sales").over(w).cast(TOTAL))


def customer_categories(orders: DataFrame, items: DataFrame, products: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Per buying customer: the sorted, comma-joined distinct category names."""
    # Order lines travel once, to their orders; what repeats goes where few rows are left.
    bought = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "category_id"), "product_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .select("customer_id", "category_id").distinct()
    )
    return (
        bought.join(categories, "category_id")
        .groupBy("customer_id")
        .agg(F.array_join(F.array_sort(F.collect_set("category_name")), ", ")
             .alias("purchase_categories"))
    )


def customer_purchase_categories(customers: DataFrame, orders: DataFrame, items: DataFrame,
                                 products: DataFrame, categories: DataFrame) -> DataFrame:
    return customers.select("customer_id", "first_name", "last_name", "city", "state").join(
        customer_categories(orders, items, products, categories), "customer_id", "left"
    )


def customer_recent_purchases(customers: DataFrame, orders: DataFrame, items: DataFrame,
                              products: DataFrame, limit: int = 5) -> DataFrame:
    """Each customer's newest order lines, at most ``limit``, ranked from 1."""
    # Names come last, so they travel only with the lines of the customers asked for.
    wanted = orders.select("order_id", "customer_id", "order_date").join(
        customers.select("customer_id"), "customer_id", "left_semi")
    lines = (
        items.select("order_item_id", "order_id", "product_id")
        .join(wanted, "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
    )
    w = Window.partitionBy("customer_id").orderBy(
        F.desc_nulls_last("order_date"), F.desc("order_item_id")
    )
    return (
        lines.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("customer_id", "rank", "order_item_id", "product_name")
    )


def customer_avg_rating(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("rating") > 0)
        .groupBy("customer_id")
        .agg(exact_mean(F.col("rating"), 2, 3).alias("avg_rating"))
    )


# Expected-result SQL (DuckDB). Means are computed with integers and rounded half up
# so that no floating point enters the expected values.
def mean_sql(sum_expr: str, count_expr: str, places: int, precision: int) -> str:
    scale = 10 ** places
    unit = "0." + "0" * (places - 1) + "1"
    return (
        f"CAST(CAST((({sum_expr}) * {2 * scale} + ({count_expr})) // (2 * ({count_expr})) "
        f"AS DECIMAL(18,0)) * {unit} AS DECIMAL({precision},{places}))"
    )


_RATED = "(SELECT * FROM reviews WHERE rating BETWEEN 1 AND 5)"

COMPANY_AVG_RATING_SQL = with_core_sql(
    f"SELECT CASE WHEN count(rating) > 0 THEN {mean_sql('sum(rating)', 'count(rating)', 2, 3)} END "
    f"AS avg_rating FROM {_RATED}", ("reviews",))

PRODUCT_AVG_RATING_SQL = with_core_sql(
    f"""SELECT p.product_id, r.avg_rating FROM products p LEFT JOIN (
      SELECT product_id, {mean_sql('sum(rating)', 'count(rating)', 2, 3)} AS avg_rating
      FROM {_RATED} GROUP BY product_id) r USING (product_id)""", ("products", "reviews"))

TOTAL_REVENUE_SQL = with_core_sql(
    "SELECT CAST(sum(quantity * price) AS DECIMAL(38,2)) AS total_revenue FROM order_items",
    ("order_items",))

MONTHLY_REVENUE_SQL = with_core_sql(
    """SELECT strftime(o.order_date, '%B') AS month,
              CAST(sum(i.quantity * i.price) AS DECIMAL(38,2)) AS monthly_revenue
       FROM order_items i JOIN orders o USING (order_id)
       WHERE year(o.order_date) = 2024 GROUP BY 1""", ("orders", "order_items"))

ORDERS_IN_MONTH_SQL = with_core_sql(
    "SELECT count(*) AS total_orders FROM orders "
    "WHERE order_date >= DATE '2024-03-01' AND order_date < DATE '2024-04-01'", ("orders",))

ORDERS_BY_STATE_SQL = with_core_sql(
    "SELECT c.state, count(*) AS order_count FROM orders o JOIN customers c USING (customer_id) "
    "GROUP BY c.state", ("customers", "orders"))

PRODUCT_CATALOG_SQL = with_core_sql(
    f"""SELECT p.product_id, p.product_name, p.price, c.category_name, r.avg_rating AS current_rating
      FROM products p JOIN categories c USING (category_id) LEFT JOIN (
      SELECT product_id, {mean_sql('sum(rating)', 'count(rating)', 2, 3)} AS avg_rating
      FROM {_RATED} GROUP BY product_id) r USING (product_id)""",
    ("categories", "products", "reviews"))

SALES_AND_REVIEWS_SUMMARY_SQL = with_core_sql(
    f"""SELECT p.product_id, p.product_name, c.category_name,
          CAST(u.units_sold * greatest(1, coalesce(r.n, 0)) AS BIGINT) AS total_quantity_sold,
          CAST(u.units_sold AS BIGINT) AS units_sold, r.current_rating
      FROM products p JOIN categories c USING (category_id)
      LEFT JOIN (SELECT product_id, sum(quantity) AS units_sold FROM order_items GROUP BY 1) u
        USING (product_id)
      LEFT JOIN (SELECT product_id, count(*) AS n,
          CASE WHEN count(rating) > 0 THEN
            {mean_sql('sum(rating)', 'count(rating)', 4, 7)} END AS current_rating
        FROM reviews GROUP BY 1) r USING (product_id)""",
    ("categories", "products", "order_items", "reviews"))

SUPPLIER_PERFORMANCE_SQL = with_core_sql(
    """SELECT r.review_id, s.supplier_name, p.product_name, r.rating, r.review_text, r.review_date
       FROM reviews r JOIN products p USING (product_id) JOIN suppliers s USING (supplier_id)""",
    ("suppliers", "products", "reviews"))

CUSTOMER_VALUE_SUMMARY_SQL = with_core_sql(
    """SELECT c.customer_id, c.first_name, c.last_name, c.email, count(*) AS total_orders,
          count(DISTINCT i.order_id) AS distinct_orders,
          CAST(sum(i.quantity * i.price) AS DECIMAL(38,2)) AS total_spent
       FROM customers c JOIN orders o USING (customer_id) JOIN order_items i USING (order_id)
       GROUP BY 1, 2, 3, 4""", ("customers", "orders", "order_items"))

CUSTOMER_ORDER_HISTORY_SQL = with_core_sql(
    """SELECT c.customer_id, c.first_name, o.order_id, o.order_date, o.total_amount
       FROM orders o JOIN customers c USING (customer_id)""", ("customers", "orders"))

ORDER_DASHBOARD_SQL = with_core_sql(
    """SELECT o.order_id, o.order_date, o.total_amount,
          c.first_name || ' ' || c.last_name AS customer_name, c.city, c.state
       FROM orders o JOIN customers c USING (customer_id)""", ("customers", "orders"))

GEOGRAPHIC_SALES_SQL = with_core_sql(
    """SELECT c.state, c.city, count(DISTINCT o.order_id) AS number_of_orders,
          CAST(sum(i.quantity * i.price) AS DECIMAL(38,2)) AS total_revenue
       FROM order_items i JOIN orders o USING (order_id) JOIN customers c USING (customer_id)
       GROUP BY 1, 2""", ("customers", "orders", "order_items"))

RUNNING_SALES_TOTAL_SQL = with_core_sql(
    """SELECT order_date, daily_sales,
          CAST(sum(daily_sales) OVER (ORDER BY order_date) AS DECIMAL(38,2)) AS running_total_sales
       FROM (SELECT o.order_date, CAST(sum(i.quantity * i.price) AS DECIMAL(38,2)) AS daily_sales
             FROM order_items i JOIN orders o USING (order_id)
             WHERE o.order_date IS NOT NULL GROUP BY 1)""", ("orders", "order_items"))

CUSTOMER_CATEGORIES_SQL_BODY = """(SELECT o.customer_id,
       string_agg(DISTINCT cat.category_name, ', ' ORDER BY cat.category_name) AS purchase_categories
     FROM order_items i JOIN orders o USING (order_id) JOIN products p USING (product_id)
     JOIN categories cat ON cat.category_id = p.category_id GROUP BY 1)"""

CUSTOMER_PURCHASE_CATEGORIES_SQL = with_core_sql(
    f"""SELECT c.customer_id, c.first_name, c.last_name, c.city, c.state, pc.purchase_categories
       FROM customers c LEFT JOIN {CUSTOMER_CATEGORIES_SQL_BODY} pc USING (customer_id)""",
    ("categories", "products", "customers", "orders", "order_items"))

RECENT_PURCHASES_SQL_BODY = """(SELECT * FROM (
      SELECT o.customer_id, row_number() OVER (PARTITION BY o.customer_id
               ORDER BY o.order_date DESC NULLS LAST, i.order_item_id DESC) AS rank,
             i.order_item_id, p.product_name
      FROM order_items i JOIN products p USING (product_id) JOIN orders o USING (order_id)
      WHERE o.customer_id IN (SELECT customer_id FROM customers)) WHERE rank <= 5)"""

CUSTOMER_RECENT_PURCHASES_SQL = with_core_sql(
    f"SELECT customer_id, CAST(rank AS INT) AS rank, order_item_id, product_name "
    f"FROM {RECENT_PURCHASES_SQL_BODY}", ("products", "customers", "orders", "order_items"))

CUSTOMER_AVG_RATING_SQL_BODY = f"""(SELECT customer_id,
      {mean_sql('sum(rating)', 'count(rating)', 2, 3)} AS avg_rating
    FROM reviews WHERE rating > 0 GROUP BY 1)"""

CUSTOMER_AVG_RATING_SQL = with_core_sql(
    f"SELECT * FROM {CUSTOMER_AVG_RATING_SQL_BODY}", ("reviews",))

LOOKUP_BY_KEY_SQL = with_core_sql("""
SELECT product_id, product_name, price, category_name
FROM products JOIN categories USING (category_id)
WHERE product_id IN (SELECT row_key FROM change_log WHERE source_table = 'products')""", ("categories", "products"))
