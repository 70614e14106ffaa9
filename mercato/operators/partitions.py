"""Partition schemes of the maintained store.

Each scheme assigns a ``partition_name`` column and the table is written with
``partitionBy('partition_name')``, so reading one partition is a filter on that
column and Spark prunes every other directory. The schemes are parameters; the
list of partitions of a scheme, empty ones included, comes from the same
parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "partition_name"


@dataclass(frozen=True)
class Scheme:
    table: str
    # (partition_name, partition_description) in scheme order.
    partitions: tuple[tuple[str, str], ...]

    def catalog(self, spark: SparkSession) -> DataFrame:
        rows = [(self.table, name, desc, i) for i, (name, desc) in enumerate(self.partitions)]
        return spark.createDataFrame(
            rows, "table_name string, partition_name string, partition_description string, ordinal int"
        )


def order_year_scheme(first_year: int = 2023, last_year: int = 2026) -> Scheme:
    """Ranges by order year: before first_year, one per year, then the future."""
    parts = [(f"p_orders_{first_year - 1}", str(first_year))]
    parts += [(f"p_orders_{y}", str(y + 1)) for y in range(first_year, last_year)]
    parts.append(("p_orders_future", "MAXVALUE"))
    return Scheme("orders", tuple(parts))


def order_year_partition(order_date: Column, first_year: int = 2023, last_year: int = 2026) -> Column:
    year = F.year(order_date)
    expr = F.when(year < first_year, F.lit(f"p_orders_{first_year - 1}"))
    for y in range(first_year, last_year):
        expr = expr.when(year == y, F.lit(f"p_orders_{y}"))
    return expr.otherwise(F.lit("p_orders_future"))


# Zipcode ranges: exclusive text bounds '10000' to '90000'. A zip below
# '10000' lands in p_zip1, below '20000' in p_zip2 and so on; the rest in p_zip0.
ZIP_BOUNDS = [f"{d}0000" for d in range(1, 10)]


def zip_scheme() -> Scheme:
    parts = [(f"p_zip{i + 1}", f"'{bound}'") for i, bound in enumerate(ZIP_BOUNDS)]
    parts.append(("p_zip0", "MAXVALUE"))
    return Scheme("customers", tuple(parts))


def zip_partition(zipcode: Column) -> Column:
    expr = None
    for i, bound in enumerate(ZIP_BOUNDS):
        cond = zipcode < F.lit(bound)
        name = F.lit(f"p_zip{i + 1}")
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(F.lit("p_zip0"))


# Rating lists: 1 and 2 poor, 3 average, 4 and 5 good, 0 unrated.
RATING_LISTS = [
    ("p_poor_reviews", [1, 2]),
    ("p_average_reviews", [3]),
    ("p_good_reviews", [4, 5]),
    ("p_unrated", [0]),
]


def rating_scheme() -> Scheme:
    return Scheme("reviews", tuple((name, ",".join(map(str, values))) for name, values in RATING_LISTS))


def rating_partition(rating: Column) -> Column:
    expr = None
    for name, values in RATING_LISTS:
        cond = rating.isin(values)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def partition_orders_by_year(orders: DataFrame, first_year: int = 2023, last_year: int = 2026) -> DataFrame:
    return orders.withColumn(PARTITION, order_year_partition(F.col("order_date"), first_year, last_year))


def partition_customers_by_zip(customers: DataFrame) -> DataFrame:
    return customers.withColumn(PARTITION, zip_partition(F.col("zipcode")))


def partition_reviews_by_rating(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn(PARTITION, rating_partition(F.col("rating")))


def partition_counts(spark: SparkSession, assigned: dict[str, DataFrame], schemes: dict[str, Scheme]) -> DataFrame:
    """Exact row count of every partition of every scheme, empty partitions included."""
    out = None
    for table, scheme in schemes.items():
        counts = assigned[table].groupBy(PARTITION).agg(F.count(F.lit(1)).alias("row_count"))
        part = scheme.catalog(spark).join(counts, PARTITION, "left").select(
            "table_name", PARTITION, "partition_description",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "ordinal",
        )
        out = part if out is None else out.unionByName(part)
    return out.orderBy("table_name", "ordinal").drop("ordinal")
