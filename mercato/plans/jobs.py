"""Jobs that publish tables: the core load, the maintained store, the warehouse,
the document collections, the reshaped product table, CSV exports and the
nightly refresh that chains them.

Each job writes to the store folder of its input root (``mercato.config``) and
returns a summary DataFrame read back from what it wrote.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.config import store_for
from mercato.operators import (
    cleaning, documents, governance, maintenance, partitions, warehouse,
)
from mercato.plans.inputs import Inputs
from mercato.schemas import FEED_NAMES, FEED_SCHEMAS
from mercato.sources import csv as csv_io
from mercato.sources.feeds import POSITION
from mercato.sources.store import Snapshot, Store, run_key

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

log = logging.getLogger(__name__)


def _store(spark: SparkSession, root: str) -> Store:
    return Store(spark, store_for(spark, root))


def _run_key(as_of: dt.datetime) -> str:
    return run_key(as_of.isoformat())


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


# Core load -----------------------------------------------------------------

def publish_core(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Store:
    """Clean the seven feeds, publish the core tables and the quarantine together,
    and append one lineage record per core table."""
    inputs = Inputs(spark, root)
    store = _store(spark, root)
    # Each feed is judged once; accepted and rejected rows are two parts of the result.
    judged = {t: cleaning.judge_feed(inputs.raw(s.feed), s).persist() for t, s in cleaning.SPECS.items()}
    tables = {t: judged[t].where(cleaning.ACCEPTED).select(*s.columns) for t, s in cleaning.SPECS.items()}
    tables["quarantine"] = _union([cleaning.rejected_rows(judged[t], s) for t, s in cleaning.SPECS.items()])
    core = store.publish("core", tables)
    for rows in judged.values():
        rows.unpersist()
    written = {t: core.read(t) for t in cleaning.SPECS}
    store.append("lineage", f"core-{_run_key(as_of)}", governance.lineage_log(written, as_of))
    return store


def core_from_store(store: Store) -> dict[str, DataFrame]:
    core = store.pinned("core")
    return {t: core.read(t) for t in cleaning.SPECS}


def load_core_tables(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Staged, accepted and rejected row counts of every core table just published."""
    core = publish_core(spark, root, as_of).pinned("core")
    inputs = Inputs(spark, root)
    parts = []
    for table in cleaning.TABLE_ORDER:
        spec = cleaning.SPECS[table]
        staged = _count(inputs.raw(spec.feed)).scalar()
        accepted = _count(core.read(table)).scalar()
        parts.append(_count(inputs.raw(spec.feed)).select(
            F.lit(table).alias("table_name"),
            staged.alias("staged_rows"),
            accepted.alias("accepted_rows"),
            (staged - accepted).alias("rejected_rows"),
        ))
    return _union(parts)


# Maintained store ------------------------------------------------------------

def maintained_tables(cores: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF
                      ) -> dict[str, DataFrame]:
    """Orders with recomputed totals, rated products, then nulls backfilled and
    the three partition columns assigned."""
    totals = maintenance.order_totals_backfill(cores["orders"], cores["order_items"])
    orders = cores["orders"].drop("total_amount").join(totals, "order_id").select(
        "order_id", "customer_id", "order_date", "total_amount")
    products = cores["products"].join(
        maintenance.product_ratings_backfill(cores["products"], cores["reviews"]), "product_id")
    orders = maintenance.backfilled_orders(orders, as_of)
    reviews = maintenance.backfilled_reviews(cores["reviews"])
    return {
        "orders": partitions.partition_orders_by_year(orders),
        "customers": partitions.partition_customers_by_zip(cores["customers"]),
        "reviews": partitions.partition_reviews_by_rating(reviews),
        "products": products,
    }


SCHEMES = {
    "orders": partitions.order_year_scheme(),
    "customers": partitions.zip_scheme(),
    "reviews": partitions.rating_scheme(),
}


def publish_maintained(spark: SparkSession, root: str, cores: dict[str, DataFrame] | None = None,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> Snapshot:
    cores = cores or Inputs(spark, root).cores()
    return _store(spark, root).publish(
        "maintained", maintained_tables(cores, as_of), partition_by={t: [partitions.PARTITION] for t in SCHEMES})


def rebuild_partitioned_store(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                              cores: dict[str, DataFrame] | None = None) -> DataFrame:
    """Row count of every partition of the three written tables, empty ones included."""
    maintained = publish_maintained(spark, root, cores, as_of)
    written = {t: maintained.read(t) for t in SCHEMES}
    return partitions.partition_counts(spark, written, SCHEMES).drop("partition_description")


def _partitioned(spark: SparkSession, root: str, table: str, rows: DataFrame) -> DataFrame:
    """``rows`` written with a folder per partition, read back."""
    written = _store(spark, root).publish(f"{table}_by_partition", {table: rows}, {table: [partitions.PARTITION]})
    return written.read(table)


def _orders_by_year(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    orders = maintenance.backfilled_orders(Inputs(spark, root).core("orders"), as_of)
    return _partitioned(spark, root, "orders", partitions.partition_orders_by_year(orders))


def partition_orders_by_year(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders written by year, those without a date under the date of ``as_of``."""
    return _orders_by_year(spark, root, as_of).select("order_id", "order_date", "partition_name")


def partition_customers_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Customers written by range of their zip code."""
    customers = partitions.partition_customers_by_zip(Inputs(spark, root).core("customers"))
    return _partitioned(spark, root, "customers", customers).select("customer_id", "zipcode", "partition_name")


def partition_reviews_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Reviews written by group of ratings, null ratings as unrated."""
    reviews = maintenance.backfilled_reviews(Inputs(spark, root).core("reviews"))
    return _partitioned(spark, root, "reviews", partitions.partition_reviews_by_rating(reviews)).select(
        "review_id", "rating", "partition_name")


def partition_scan(spark: SparkSession, root: str, partition_name: str = "p_orders_2024",
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders of one partition; the filter on the partition column prunes the others.

    The orders are partitioned anew first, so the result follows the input and ``as_of``.
    """
    return _orders_by_year(spark, root, as_of).where(F.col(partitions.PARTITION) == partition_name).select(
        "order_id", "customer_id", "order_date", "total_amount")


def partition_stats(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    inputs = Inputs(spark, root)
    tables = maintained_tables(inputs.cores(), as_of)
    return partitions.partition_counts(spark, {t: tables[t] for t in SCHEMES}, SCHEMES)


# Warehouse -----------------------------------------------------------------

MAINTAINED_TABLES = ["orders", "customers", "reviews", "products"]
WAREHOUSE_TABLES = ["dim_customer", "dim_product", "dim_date", "fact_sales", "fact_reviews"]


def warehouse_tables(cores: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_customer": warehouse.dim_customer(cores["customers"]),
        "dim_product": warehouse.dim_product(cores["products"], cores["categories"], cores["suppliers"]),
        "dim_date": warehouse.dim_date(cores["orders"], cores["reviews"]),
        "fact_sales": warehouse.fact_sales(cores["orders"], cores["order_items"]),
        "fact_reviews": warehouse.fact_reviews(cores["reviews"]),
    }


def warehouse_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      cores: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rebuild the five star-schema tables in full and publish them as one snapshot."""
    store = _store(spark, root)
    cores = cores or Inputs(spark, root).cores()
    published = store.publish("warehouse", warehouse_tables(cores))
    counts = _union([
        _count(published.read(t)).select(
            F.lit(i + 1).alias("batch_id"), F.lit("warehouse_refresh").alias("source_system"),
            F.lit(t).alias("target_system"), F.col("n").alias("records_moved"))
        for i, t in enumerate(WAREHOUSE_TABLES)
    ])
    store.append("lineage", f"warehouse-{_run_key(as_of)}", governance.lineage_records(counts, as_of))
    return _union([
        _count(published.read(t)).select(F.lit(t).alias("table_name"),
                                                   F.col("n").alias("row_count"))
        for t in WAREHOUSE_TABLES
    ])


# Nightly refresh -------------------------------------------------------------

def nightly_refresh(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load, rebuild, refresh the warehouse and the quality log, in order.

    Each step's written tables get a lineage record. A failing step is recorded
    as 'Failure', its reason goes to the log, and the later steps do not run.
    """
    store = _store(spark, root)
    key = _run_key(as_of)

    def load() -> dict[str, DataFrame]:
        core = publish_core(spark, root, as_of).pinned("core")
        return {t: core.read(t) for t in [*cleaning.TABLE_ORDER, "quarantine"]}

    def rebuild() -> dict[str, DataFrame]:
        maintained = publish_maintained(spark, root, core_from_store(store), as_of)
        return {t: maintained.read(t) for t in MAINTAINED_TABLES}

    def refresh() -> dict[str, DataFrame]:
        published = store.publish("warehouse", warehouse_tables(core_from_store(store)))
        return {t: published.read(t) for t in WAREHOUSE_TABLES}

    def check() -> dict[str, DataFrame]:
        feeds = Inputs(spark, root).feeds()
        store.append("quality", key, governance.quality_log(cleaning.check_constraints(feeds), feeds, as_of))
        return {"quality_log": store.read_log("quality").where(F.col("run") == key)}

    steps = [
        ("load_core_tables", load, [*cleaning.TABLE_ORDER, "quarantine"]),
        ("rebuild_partitioned_store", rebuild, MAINTAINED_TABLES),
        ("warehouse_refresh", refresh, WAREHOUSE_TABLES),
        ("quality_log", check, ["quality_log"]),
    ]
    records: list[tuple[str, str, int, str]] = []
    for step, run, targets in steps:
        try:
            records += [(step, name, df.count(), "Success") for name, df in run().items()]
        except Exception:
            log.exception("%s failed; later steps are left out", step)
            records += [(step, name, 0, "Failure") for name in targets]
            break
    out = spark.createDataFrame(
        records, "source_system string, target_system string, records_moved long, status string")
    store.append("lineage", f"nightly-{key}", out.withColumn("transfer_date", F.lit(as_of).cast("timestamp")))
    return store.read_log("lineage").where(F.col("run") == f"nightly-{key}").select(
        "source_system", "target_system", "records_moved", "status")


# Documents -----------------------------------------------------------------

COLLECTIONS = {"customer_profiles": "customers", "product_catalog": "products", "reviews": "reviews"}


def document_collections(cores: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "customer_profiles": documents.customer_documents(cores["customers"]),
        "product_catalog": documents.product_documents(
            cores["products"], cores["categories"], cores["reviews"]),
        "reviews": documents.review_documents(cores["reviews"]),
    }


def write_collection(path: str, docs: DataFrame) -> None:
    """Replace a collection with ``docs`` as JSON Lines (variants as JSON text)."""
    out = docs
    for f in docs.schema.fields:
        if isinstance(f.dataType, T.VariantType):
            out = out.withColumn(f.name, F.to_json(F.col(f.name)))
    out.write.mode("overwrite").json(path)


def read_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a collection back with its nested schema; variants parsed from their text."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.VariantType) else f.dataType)
        for f in schema.fields
    ])
    df = spark.read.schema(text_schema).json(path)
    for f in schema.fields:
        if isinstance(f.dataType, T.VariantType):
            df = df.withColumn(f.name, F.parse_json(F.col(f.name)))
    return df


def publish_documents(spark: SparkSession, root: str, cores: dict[str, DataFrame] | None = None
                      ) -> dict[str, DataFrame]:
    """Write the three collections as a new snapshot and read them back."""
    store = _store(spark, root)
    cores = cores or Inputs(spark, root).cores()
    docs = document_collections(cores)
    folder = store.new_snapshot("documents")
    for name, df in docs.items():
        write_collection(f"{folder}/{name}", df)
    store.switch("documents", folder)
    return {name: read_collection(spark, f"{folder}/{name}", df.schema) for name, df in docs.items()}


def migrate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Document count of each collection, read back from the replaced collections."""
    back = publish_documents(spark, root)
    return _union([
        _count(df).select(F.lit(name).alias("collection"), F.col("n").alias("documents"))
        for name, df in back.items()
    ])


#: Collection -> (queue that changes it, its key, the fields to show).
FOUND = {
    "customer_profiles": ("customer", "customer_id_sql", ["full_name", "email", "location", "registration_date"]),
    "product_catalog": ("product", "product_id_sql", ["name", "price", "category", "sql_current_rating"]),
    "reviews": ("review", "review_id_sql", [
        "product_id_sql", "customer_id_sql", "rating", "review_text", "review_date", "upvotes"]),
}


def find_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents of all entities with pending sync entries, as they are before the sync."""
    stored = publish_documents(spark, root)
    pending = Inputs(spark, root).raw("sync_queue").where("sync_status = 'PENDING'")
    found = []
    for collection, (queue, key, fields) in FOUND.items():
        keys = pending.where(F.col("queue_name") == queue).select("entity_id")
        found.append(documents.find_documents(stored[collection], key, keys).select(
            F.lit(collection).alias("collection"), F.col(key).alias("document_id"), F.struct(*fields).alias(queue)))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    return out.select("collection", "document_id", "customer", "product", "review")


# Reshaped products -----------------------------------------------------------

def table_reshape(spark: SparkSession, root: str) -> DataFrame:
    """Products rewritten unpartitioned with the later-added rating and vector columns."""
    store = _store(spark, root)
    products = Inputs(spark, root).core("products").select(
        "*",
        F.lit(None).cast("decimal(3,2)").alias("current_rating"),
        F.lit(None).cast("array<float>").alias("product_embedding"),
    )
    store.publish("reshaped", {"products": products})
    return store.read("reshaped", "products")


# CSV -----------------------------------------------------------------------

# Feeds written with Windows line ends; the others use line feeds.
CRLF_FEEDS = {"shop_customers", "shop_orders", "shop_reviews"}


def export_feeds(spark: SparkSession, root: str) -> str:
    """Write every raw feed as CSV under the store, in the order it was sent; returns the export folder."""
    store = _store(spark, root)
    inputs = Inputs(spark, root)
    folder = f"{store.path}/csv"
    for feed in FEED_NAMES:
        df = inputs.raw(feed).orderBy(POSITION).select(*FEED_SCHEMAS[feed].fieldNames())
        csv_io.write_csv(df, f"{folder}/{feed}", "\r\n" if feed in CRLF_FEEDS else "\n")
    return folder


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    folder = export_feeds(spark, root)
    return _union([
        csv_io.count_lines(spark, f"{folder}/{feed}", FEED_SCHEMAS[feed].fieldNames())
        .select(F.lit(feed).alias("table_name"), "data_lines")
        for feed in FEED_NAMES
    ])


def csv_stage(spark: SparkSession, root: str) -> DataFrame:
    folder = export_feeds(spark, root)
    return _union([
        csv_io.stage_csv(spark, f"{folder}/{feed}", FEED_SCHEMAS[feed].fieldNames(), feed)
        for feed in FEED_NAMES
    ])
