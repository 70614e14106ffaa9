"""Keeping derived values current: order totals, product ratings, price history,
the order archive and keyed patches.

Database triggers become set operations: a batch of changes is turned into
per-key deltas, aggregated once per key, and merged with the current values by
a join. No operator loops over rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.money import TOTAL, line_amount
from mercato.functions.ratings import exact_mean
from mercato.operators.changes import changes, latest_changes, typed_image
from mercato.operators.cleaning import with_core_sql
from mercato.operators.reports import company_avg_rating, mean_sql, order_revenue

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def order_totals_backfill(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its total recomputed from its items; 0.00 without items."""
    return orders.select("order_id").join(
        order_revenue(items).select("order_id", "revenue"), "order_id", "left"
    ).select("order_id", F.coalesce("revenue", F.lit(0)).cast("decimal(10,2)").alias("total_amount"))


def compare_order_totals(items: DataFrame, live: DataFrame) -> DataFrame:
    """Exact totals of all orders in ``items`` beside ``live`` ones (order_id, live_total).

    Orders of either side are listed; difference is null where there is no live total.
    """
    exact = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(line_amount()).cast(TOTAL).alias("exact"))
    recomputed = F.coalesce("exact", F.lit(0)).cast(TOTAL)
    return exact.join(live, "order_id", "full_outer").select(
        "order_id", recomputed.alias("recomputed_total"), F.col("live_total").cast(TOTAL).alias("live_total"),
        (F.col("live_total") - recomputed).cast(TOTAL).alias("difference"))


def _amount(image: str) -> Column:
    q, p, o = (F.col(f"{image}.quantity"), F.col(f"{image}.price"), F.col(f"{image}.order_id"))
    return F.when(q.isNotNull() & p.isNotNull() & o.isNotNull(), line_amount(q, p))


def _apply_deltas(start: DataFrame, deltas: DataFrame, previous: str = "previous_total") -> DataFrame:
    """Start totals of orders that received deltas, with the sum of those deltas."""
    per_order = deltas.where(F.col("delta").isNotNull()).groupBy("order_id").agg(
        F.sum("delta").alias("delta")
    )
    return start.join(per_order, "order_id").select(
        "order_id",
        F.col("total_amount").alias(previous),
        (F.col("total_amount") + F.col("delta")).cast(TOTAL).alias("new_total"),
    )


def item_changes(change_log: DataFrame, op: str) -> DataFrame:
    return changes(change_log, "order_items").where(F.col("op") == op)


def order_totals_on_insert(orders: DataFrame, items: DataFrame, change_log: DataFrame) -> DataFrame:
    start = order_totals_backfill(orders, items)
    deltas = item_changes(change_log, "I").select(
        F.col("after.order_id").alias("order_id"), _amount("after").alias("delta")
    )
    return _apply_deltas(start, deltas)


def order_totals_on_delete(orders: DataFrame, items: DataFrame, change_log: DataFrame) -> DataFrame:
    start = order_totals_backfill(orders, items)
    deltas = item_changes(change_log, "D").select(
        F.col("before.order_id").alias("order_id"), (-_amount("before")).alias("delta")
    )
    return _apply_deltas(start, deltas)


def order_totals_on_update(orders: DataFrame, items: DataFrame, change_log: DataFrame) -> DataFrame:
    """Totals after item updates by the legacy trigger rule and by the exact rule.

    The legacy rule only sees quantity changes, priced at the new price and
    booked to the new order; the exact rule removes the before image and adds
    the after image, so price changes and moves between orders are right.
    """
    start = order_totals_backfill(orders, items)
    upd = item_changes(change_log, "U")
    bq, aq, ap, ao = (F.col("before.quantity"), F.col("after.quantity"),
                      F.col("after.price"), F.col("after.order_id"))
    legacy = upd.where(
        bq.isNotNull() & aq.isNotNull() & ap.isNotNull() & ao.isNotNull() & (aq != bq)
    ).select(ao.alias("order_id"), line_amount(aq - bq, ap).alias("ref"), F.lit(None).alias("exact"))
    removed = upd.select(F.col("before.order_id").alias("order_id"), F.lit(None).alias("ref"),
                         (-_amount("before")).alias("exact")).where(F.col("exact").isNotNull())
    added = upd.select(ao.alias("order_id"), F.lit(None).alias("ref"),
                       _amount("after").alias("exact")).where(F.col("exact").isNotNull())
    deltas = legacy.unionByName(removed).unionByName(added).groupBy("order_id").agg(
        F.coalesce(F.sum("ref"), F.lit(0)).alias("ref"),
        F.coalesce(F.sum("exact"), F.lit(0)).alias("exact"),
    )
    return start.join(deltas, "order_id").select(
        "order_id",
        (F.col("total_amount") + F.col("ref")).cast(TOTAL).alias("new_total"),
        (F.col("total_amount") + F.col("exact")).cast(TOTAL).alias("exact_total"),
    )


def update_item_quantity(orders: DataFrame, items: DataFrame, change_log: DataFrame) -> DataFrame:
    """One balance log row per quantity-change request, without the change timestamp."""
    return quantity_requests(orders, items, change_log).drop("ts")


def quantity_requests(orders: DataFrame, items: DataFrame, change_log: DataFrame) -> DataFrame:
    """Quantity-change requests applied in seq order, with each order's running total.

    The requests are item updates with a new quantity for an existing item. The
    item's previous quantity is the one set by its preceding request (``lag``
    per item), and an order's total before a request is its start total plus
    the changes of its earlier requests (running ``sum`` per order). Items of
    unknown orders keep their change and have no totals.
    """
    start = order_totals_backfill(orders, items)
    requests = (
        item_changes(change_log, "U")
        .where(F.col("after.quantity").isNotNull())
        .select("seq", "ts", F.col("row_key").alias("order_item_id"),
                F.col("after.quantity").alias("new_quantity"))
        .join(items.select("order_item_id", "order_id", "quantity", "price"), "order_item_id")
    )
    by_item = Window.partitionBy("order_item_id").orderBy("seq")
    by_order = Window.partitionBy("order_id").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    steps = (
        requests.withColumn(
            "current_quantity",
            F.coalesce(F.lag("new_quantity").over(by_item), F.col("quantity")))
        .withColumn("change", line_amount(F.col("new_quantity") - F.col("current_quantity"),
                                          F.col("price")))
        .withColumn("changed_so_far", F.sum("change").over(by_order))
        .join(start, "order_id", "left")
    )
    new_total = (F.col("total_amount") + F.col("changed_so_far")).cast(TOTAL)
    return steps.select(
        "seq", "order_item_id", "order_id",
        (new_total - F.col("change")).cast(TOTAL).alias("previous_order_total"),
        new_total.alias("new_order_total"),
        F.col("change").cast(TOTAL).alias("amount_changed"),
        "ts",
    )


def order_balance_sheet(orders: DataFrame, items: DataFrame, change_log: DataFrame) -> DataFrame:
    log = quantity_requests(orders, items, change_log)
    return (
        log.join(orders.select("order_id", "customer_id"), "order_id", "left")
        .select(
            F.col("seq").alias("log_id"), "order_id", "customer_id",
            F.col("previous_order_total").alias("previous_total"),
            F.col("new_order_total").alias("new_total"),
            (F.col("new_order_total") - F.col("previous_order_total")).cast(TOTAL)
            .alias("balance_change"),
            F.col("ts").alias("update_timestamp"),
        )
        .orderBy(F.desc("update_timestamp"), F.desc("log_id"))
    )


def quantities_after_requests(items: DataFrame, change_log: DataFrame) -> DataFrame:
    """The item table with each requested item at its last requested quantity."""
    last = (
        item_changes(change_log, "U").where(F.col("after.quantity").isNotNull())
        .groupBy(F.col("row_key").alias("order_item_id"))
        .agg(F.max_by(F.col("after.quantity"), F.col("seq")).alias("new_quantity"))
    )
    return items.join(last, "order_item_id", "left").select(
        "order_item_id", "order_id", "product_id",
        F.coalesce("new_quantity", "quantity").alias("quantity"), "price",
    )


def price_history(change_log: DataFrame) -> DataFrame:
    """Product updates whose price really changed (both sides non-null)."""
    ch = changes(change_log, "products").where(F.col("op") == "U")
    old, new = F.col("before.price"), F.col("after.price")
    return ch.where(old.isNotNull() & new.isNotNull() & (old != new)).select(
        F.col("seq").alias("log_id"), F.col("row_key").alias("product_id"),
        old.alias("old_price"), new.alias("new_price"), F.col("ts").alias("change_timestamp"),
    )


def default_product_rating(change_log: DataFrame, reviews: DataFrame) -> DataFrame:
    """Newly inserted products, each starting at the company mean rating."""
    company = company_avg_rating(reviews)
    inserted = (
        changes(change_log, "products").where(F.col("op") == "I")
        .select(F.col("row_key").alias("product_id")).distinct()
    )
    return inserted.select("product_id", company.scalar().alias("current_rating"))


def rating_means(reviews: DataFrame) -> DataFrame:
    """Per product: mean of its non-null ratings, 2 places."""
    return (
        reviews.where(F.col("rating").isNotNull())
        .groupBy("product_id")
        .agg(exact_mean(F.col("rating"), 2, 3).alias("current_rating"))
    )


def product_ratings_backfill(products: DataFrame, reviews: DataFrame) -> DataFrame:
    return products.select("product_id").join(rating_means(reviews), "product_id", "left")


def reviews_after_changes(reviews: DataFrame, change_log: DataFrame) -> DataFrame:
    """The review table after every review change, latest seq per review winning."""
    latest = latest_changes(change_log, ["reviews"]).select(
        F.col("row_key").alias("review_id"), "op", "after_json"
    )
    image = typed_image(F.col("after_json"), "reviews")
    columns = reviews.columns
    return (
        reviews.join(latest, "review_id", "full_outer")
        .where(F.col("op").isNull() | (F.col("op") != "D"))
        .select("review_id", *[
            F.when(F.col("op").isNull(), F.col(c)).otherwise(image.getField(c)).alias(c)
            for c in columns if c != "review_id"
        ])
    )


def product_ratings_on_change(reviews: DataFrame, change_log: DataFrame) -> DataFrame:
    """Fresh ratings of every product named in a review change's before or after image."""
    ch = changes(change_log, "reviews")
    touched = (
        ch.select(F.col("before.product_id").alias("product_id"))
        .union(ch.select(F.col("after.product_id").alias("product_id")))
        .where(F.col("product_id").isNotNull())
        .distinct()
    )
    return touched.join(
        rating_means(reviews_after_changes(reviews, change_log)), "product_id", "left"
    )


def archive_cutoff(as_of: dt.datetime) -> dt.datetime:
    return as_of - dt.timedelta(days=365)


def archived_orders(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders dated strictly before as_of minus 365 days, stamped with archived_at."""
    cutoff = archive_cutoff(as_of)
    return orders.where(F.col("order_date").cast("timestamp") < F.lit(cutoff)).select(
        "order_id", "customer_id", "order_date", "total_amount",
        F.lit(as_of).cast("timestamp").alias("archived_at"),
    )


def live_orders(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The complement of ``archived_orders``: recent orders and orders without a date."""
    cutoff = archive_cutoff(as_of)
    return orders.where(
        F.col("order_date").isNull() | (F.col("order_date").cast("timestamp") >= F.lit(cutoff))
    )


def keyed_update(products: DataFrame, change_log: DataFrame) -> DataFrame:
    """Products patched from the latest product update per key; description untouched.

    A latest update without an after image carries no values and patches nothing.
    """
    patched = ["product_name", "price", "category_id", "supplier_id"]
    latest = (
        changes(change_log, "products").where(F.col("op") == "U")
        .groupBy(F.col("row_key").alias("product_id"))
        .agg(F.max_by(F.col("after"), F.col("seq")).alias("_patch"))
    )
    merged = products.join(latest, "product_id", "left")
    return merged.select(
        "product_id",
        *[F.when(F.col("_patch").isNotNull(), F.col("_patch").getField(c)).otherwise(F.col(c)).alias(c)
          for c in patched],
        "product_description",
    )


def keyed_delete(products: DataFrame, change_log: DataFrame) -> DataFrame:
    """Rows removed by product deletes: the products and their price history."""
    deleted = (
        changes(change_log, "products").where(F.col("op") == "D")
        .select(F.col("row_key").alias("product_id")).distinct()
    )
    removed_products = products.select("product_id").join(deleted, "product_id", "left_semi")
    removed_history = price_history(change_log).join(deleted, "product_id", "left_semi")
    return removed_products.select(
        F.lit("products").alias("table_name"), F.col("product_id").alias("record_id")
    ).unionByName(
        removed_history.select(F.lit("price_history").alias("table_name"),
                               F.col("log_id").alias("record_id"))
    )


def backfilled_orders(orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return orders.withColumn("order_date", F.coalesce("order_date", F.lit(as_of.date())))


def backfilled_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("rating", F.coalesce("rating", F.lit(0)))


def backfill_nulls(orders: DataFrame, reviews: DataFrame,
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every value the null backfill changes."""
    return orders.where(F.col("order_date").isNull()).select(
        F.lit("orders").alias("table_name"), F.col("order_id").alias("record_id"),
        F.lit("order_date").alias("column_name"),
        F.lit(as_of.date().isoformat()).alias("new_value"),
    ).unionByName(
        reviews.where(F.col("rating").isNull()).select(
            F.lit("reviews").alias("table_name"), F.col("review_id").alias("record_id"),
            F.lit("rating").alias("column_name"), F.lit("0").alias("new_value"),
        )
    )


# Expected-result SQL (DuckDB).
_ITEMS_DEDUP = "(SELECT DISTINCT * FROM change_log WHERE source_table = 'order_items')"


def _j(side: str, field: str, cast: str) -> str:
    return f"TRY_CAST(json_extract_string({side}_json, '$.{field}') AS {cast})"


_START_TOTALS = """(SELECT o.order_id, CAST(coalesce(sum(i.quantity * i.price), 0) AS DECIMAL(10,2))
    AS total_amount FROM orders o LEFT JOIN order_items i USING (order_id) GROUP BY 1)"""

ORDER_TOTALS_BACKFILL_SQL = with_core_sql(
    f"SELECT * FROM {_START_TOTALS}", ("orders", "order_items"))


def _delta_sql(op: str, side: str, sign: str) -> str:
    return with_core_sql(f"""
SELECT s.order_id, s.total_amount AS previous_total,
       CAST(s.total_amount + d.delta AS DECIMAL(38,2)) AS new_total
FROM {_START_TOTALS} s JOIN (
  SELECT {_j(side, 'order_id', 'BIGINT')} AS order_id,
         sum({sign}{_j(side, 'quantity', 'INT')} * {_j(side, 'price', 'DECIMAL(10,2)')}) AS delta
  FROM {_ITEMS_DEDUP} WHERE op = '{op}' AND {_j(side, 'order_id', 'BIGINT')} IS NOT NULL
    AND {_j(side, 'quantity', 'INT')} IS NOT NULL AND {_j(side, 'price', 'DECIMAL(10,2)')} IS NOT NULL
  GROUP BY 1) d USING (order_id)""", ("orders", "order_items"))


ORDER_TOTALS_ON_INSERT_SQL = _delta_sql("I", "after", "")
ORDER_TOTALS_ON_DELETE_SQL = _delta_sql("D", "before", "-")

PRICE_HISTORY_SQL = f"""
SELECT seq AS log_id, row_key AS product_id, {_j('before', 'price', 'DECIMAL(10,2)')} AS old_price,
       {_j('after', 'price', 'DECIMAL(10,2)')} AS new_price, CAST(ts AS TIMESTAMP) AS change_timestamp
FROM (SELECT DISTINCT * FROM change_log WHERE source_table = 'products' AND op = 'U')
WHERE {_j('before', 'price', 'DECIMAL(10,2)')} <> {_j('after', 'price', 'DECIMAL(10,2)')}
"""

PRODUCT_RATINGS_BACKFILL_SQL = with_core_sql(f"""
SELECT p.product_id, r.current_rating FROM products p LEFT JOIN (
  SELECT product_id, {mean_sql('sum(rating)', 'count(rating)', 2, 3)} AS current_rating
  FROM reviews WHERE rating IS NOT NULL GROUP BY 1) r USING (product_id)""", ("products", "reviews"))

ARCHIVE_OLD_ORDERS_SQL = with_core_sql("""
SELECT order_id, customer_id, order_date, total_amount, TIMESTAMP '2025-07-01 00:00:00' AS archived_at
FROM orders WHERE CAST(order_date AS TIMESTAMP) < TIMESTAMP '2024-07-01 00:00:00'""", ("orders",))

BACKFILL_NULLS_SQL = with_core_sql("""
SELECT 'orders' AS table_name, order_id AS record_id, 'order_date' AS column_name,
       '2025-07-01' AS new_value FROM orders WHERE order_date IS NULL
UNION ALL
SELECT 'reviews', review_id, 'rating', '0' FROM reviews WHERE rating IS NULL""", ("orders", "reviews"))

KEYED_DELETE_SQL = with_core_sql(f"""
WITH deleted AS (SELECT DISTINCT row_key FROM change_log WHERE source_table = 'products' AND op = 'D')
SELECT 'products' AS table_name, product_id AS record_id FROM products
WHERE product_id IN (SELECT row_key FROM deleted)
UNION ALL
SELECT 'price_history', log_id FROM ({PRICE_HISTORY_SQL}) WHERE product_id IN (SELECT row_key FROM deleted)
""", ("products",))

KEYED_UPDATE_SQL = with_core_sql(f"""
WITH patch AS (SELECT row_key AS product_id, arg_max_null(after_json, seq) AS j FROM change_log
               WHERE source_table = 'products' AND op = 'U' GROUP BY 1)
SELECT p.product_id,
  CASE WHEN j IS NULL THEN p.product_name ELSE json_extract_string(j, '$.product_name') END AS product_name,
  CASE WHEN j IS NULL THEN p.price ELSE TRY_CAST(json_extract_string(j, '$.price') AS DECIMAL(10,2)) END AS price,
  CASE WHEN j IS NULL THEN p.category_id ELSE TRY_CAST(json_extract_string(j, '$.category_id') AS BIGINT) END AS category_id,
  CASE WHEN j IS NULL THEN p.supplier_id ELSE TRY_CAST(json_extract_string(j, '$.supplier_id') AS BIGINT) END AS supplier_id,
  p.product_description
FROM products p LEFT JOIN patch USING (product_id)""", ("products",))
