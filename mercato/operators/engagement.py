"""What visitors do on the site, beside what is sold and what the search returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.money import TOTAL, exact_sum, line_amount
from mercato.operators.cleaning import with_core_sql
from mercato.operators.search import QUERIES_SQL, SEARCH_PRODUCTS_SQL


def product_engagement(activity: DataFrame, products: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: how many customers viewed, carted and bought it on the site, and its sales.

    Events are reduced to one row per product and customer first, so neither a
    busy customer nor a repeated event counts twice.
    """
    def did(action: str) -> Column:
        return F.max((F.col("action") == action).cast("long"))

    reached = (
        activity.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .where(F.col("action").isin("view_product", "add_to_cart", "purchase"))
        .groupBy("product_id", "customer_id")
        .agg(did("view_product").alias("viewed"), did("add_to_cart").alias("carted"),
             did("purchase").alias("bought"))
        .groupBy("product_id")
        .agg(F.sum("viewed").alias("viewers"), F.sum("carted").alias("carters"),
             F.sum("bought").alias("buyers"), F.sum(F.col("viewed") * F.col("bought")).alias("converted"))
    )
    sold = items.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("units_sold"), exact_sum(line_amount()).alias("revenue"))
    counts = ["viewers", "carters", "buyers", "converted", "units_sold"]
    return (
        products.select("product_id", "product_name")
        .join(reached, "product_id", "left").join(sold, "product_id", "left")
        .select("product_id", "product_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
                F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"))
    )


def products_after_searches(activity: DataFrame) -> DataFrame:
    """Distinct (query_id, product_id): what each customer turned to between a search and the next one.

    The latest search is looked up within a customer's day; only one row per customer
    and day is needed to carry a search over to later days, so a customer with very
    many events is spread over many tasks.
    """
    search = F.col("action").eqNullSafe("search")
    events = activity.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "event_id", "event_time", "product_id", search.alias("search"),
        F.coalesce(F.to_date("event_time"), F.lit("0001-01-01").cast("date")).alias("day"))
    so_far = (Window.partitionBy("customer_id", "day").orderBy("event_time", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.when(F.col("search"), F.col("event_id")), ignorenulls=True)
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy("customer_id", "day")
        .agg(F.max(F.when(F.col("search"), F.struct("event_time", "event_id")))["event_id"].alias("last"))
        .select("customer_id", "day", F.last("last", ignorenulls=True).over(earlier_days).alias("carried"))
    )
    return (
        events.withColumn("today", latest.over(so_far))
        .where(~F.col("search") & F.col("product_id").isNotNull())
        .join(days, ["customer_id", "day"])
        .select(F.coalesce("today", "carried").alias("query_id"), "product_id")
        .where(F.col("query_id").isNotNull()).distinct()
    )


def evaluate_search(activity: DataFrame, queries: DataFrame, results: DataFrame) -> DataFrame:
    """Precision, recall and reciprocal rank of every search that was followed by products.

    ``queries`` holds the query_id of every search answered, ``results`` (query_id,
    rank, product_id) the answers. A result is a hit when the customer turned to that
    product before searching again.
    """
    relevant = products_after_searches(activity).join(queries.select("query_id").distinct(), "query_id", "left_semi")
    found = (
        results.select("query_id", "rank", "product_id")
        .join(relevant.withColumn("hit", F.lit(True)), ["query_id", "product_id"], "left")
        .groupBy("query_id")
        .agg(F.count("*").alias("returned"), F.count("hit").alias("hits"),
             F.min(F.when(F.col("hit"), F.col("rank"))).alias("first_hit"))
    )
    hits = F.coalesce("hits", F.lit(0))
    return (
        relevant.groupBy("query_id").agg(F.count("*").alias("relevant"))
        .join(found, "query_id", "left")
        .select("query_id", "relevant", hits.cast("long").alias("hits"),
                F.coalesce(hits / F.col("returned"), F.lit(0.0)).alias("precision"),
                (hits / F.col("relevant")).alias("recall"),
                F.coalesce(1.0 / F.col("first_hit"), F.lit(0.0)).alias("reciprocal_rank"))
    )


def mean_measures(judged: DataFrame) -> DataFrame:
    """One row: how many searches were judged and the mean of each measure."""
    return judged.agg(F.count("*").alias("searches"),
                      *[F.avg(c).alias(c) for c in ("precision", "recall", "reciprocal_rank")])


# Expected-result SQL (DuckDB).
PRODUCT_ENGAGEMENT_SQL = with_core_sql("""
WITH reached AS (
  SELECT product_id, count(*) FILTER (v) AS viewers, count(*) FILTER (c) AS carters,
         count(*) FILTER (b) AS buyers, count(*) FILTER (v AND b) AS converted
  FROM (SELECT product_id, customer_id, bool_or(action = 'view_product') AS v,
               bool_or(action = 'add_to_cart') AS c, bool_or(action = 'purchase') AS b
        FROM customer_activity WHERE customer_id IS NOT NULL GROUP BY 1, 2)
  GROUP BY 1),
sold AS (SELECT product_id, sum(quantity) AS units, sum(quantity * price) AS revenue
         FROM order_items GROUP BY 1)
SELECT p.product_id, p.product_name, coalesce(viewers, 0), coalesce(carters, 0), coalesce(buyers, 0),
       coalesce(converted, 0), CAST(coalesce(units, 0) AS BIGINT), CAST(coalesce(revenue, 0) AS DECIMAL(38,2))
FROM products p LEFT JOIN reached USING (product_id) LEFT JOIN sold USING (product_id)""",
                                       ("products", "order_items"))

EVALUATE_SEARCH_SQL = f"""
WITH results AS ({SEARCH_PRODUCTS_SQL}),
events AS (
  SELECT event_id, action, product_id,
         last_value(CASE WHEN action = 'search' THEN event_id END IGNORE NULLS) OVER (
           PARTITION BY customer_id ORDER BY event_time NULLS FIRST, event_id NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS query_id
  FROM customer_activity WHERE customer_id IS NOT NULL),
relevant AS (
  SELECT DISTINCT query_id, product_id FROM events
  WHERE action IS DISTINCT FROM 'search' AND product_id IS NOT NULL
    AND query_id IN (SELECT query_id FROM {QUERIES_SQL}))
SELECT v.query_id, v.n AS relevant, coalesce(f.hits, 0) AS hits,
       coalesce(f.hits / f.returned, 0) AS precision, coalesce(f.hits, 0) / v.n AS recall,
       coalesce(1 / f.first_hit, 0) AS reciprocal_rank
FROM (SELECT query_id, count(*) AS n FROM relevant GROUP BY 1) v
LEFT JOIN (
  SELECT r.query_id, count(*) AS returned, count(e.product_id) AS hits,
         min(CASE WHEN e.product_id IS NOT NULL THEN r.rank END) AS first_hit
  FROM results r LEFT JOIN relevant e ON e.query_id = r.query_id AND e.product_id = r.product_id
  GROUP BY 1) f USING (query_id)"""
