"""Jobs over the change stream and the sync queue: derived-value upkeep,
change capture, replication and reconciliation, and document sync."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from mercato.config import store_for
from mercato.operators import changes, documents, maintenance, sync
from mercato.plans.inputs import Inputs
from mercato.sources.store import Store
from mercato.sources.store import run_key as _run_key

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _store(spark: SparkSession, root: str) -> Store:
    return Store(spark, store_for(spark, root))


def _oic(spark: SparkSession, root: str):
    i = Inputs(spark, root)
    return i.core("orders"), i.core("order_items"), i.raw("change_log")


def order_totals_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Order totals recomputed from items; the orders table is rewritten with them."""
    i = Inputs(spark, root)
    totals = maintenance.order_totals_backfill(i.core("orders"), i.core("order_items"))
    orders = i.core("orders").drop("total_amount").join(totals, "order_id").select(
        "order_id", "customer_id", "order_date", "total_amount")
    store = _store(spark, root)
    store.publish("recomputed_orders", {"orders": orders})
    return store.read("recomputed_orders", "orders").select("order_id", "total_amount")


def order_totals_on_insert(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.order_totals_on_insert(*_oic(spark, root))


def order_totals_on_update(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.order_totals_on_update(*_oic(spark, root))


def order_totals_on_delete(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.order_totals_on_delete(*_oic(spark, root))


def update_item_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Balance log of every quantity request; items are rewritten with the new quantities."""
    orders, items, log = _oic(spark, root)
    store = _store(spark, root)
    balance = maintenance.quantity_requests(orders, items, log)
    store.append("order_balance_log", _run_key(root, "quantity"), balance)
    store.publish("requested_items", {"order_items": maintenance.quantities_after_requests(items, log)})
    return store.read_log("order_balance_log").where(
        F.col("run") == _run_key(root, "quantity")).select(
        "seq", "order_item_id", "order_id", "previous_order_total", "new_order_total", "amount_changed")


def order_balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.order_balance_sheet(*_oic(spark, root))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Real price changes, appended to the price history table (once per change log)."""
    store = _store(spark, root)
    run = _run_key(root, "price_history")
    store.append("price_history", run, maintenance.price_history(Inputs(spark, root).raw("change_log")))
    return store.read_log("price_history").where(F.col("run") == run).drop("run")


def default_product_rating(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return maintenance.default_product_rating(i.raw("change_log"), i.core("reviews"))


def product_ratings_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every product's rating from its reviews; the products table is rewritten with it."""
    i = Inputs(spark, root)
    ratings = maintenance.product_ratings_backfill(i.core("products"), i.core("reviews"))
    store = _store(spark, root)
    store.publish("rated_products", {"products": i.core("products").join(ratings, "product_id")})
    return store.read("rated_products", "products").select("product_id", "current_rating")


def product_ratings_on_change(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return maintenance.product_ratings_on_change(i.core("reviews"), i.raw("change_log"))


def archive_old_orders(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders older than a year before as_of, moved to the archive.

    The archive and the live orders are published as one snapshot, so no reader
    sees an order in both or in neither. Orders that a run with another ``as_of``
    archived stay in the archive with their stamp and are not moved again.
    """
    orders = Inputs(spark, root).core("orders")
    store = _store(spark, root)
    stamp = F.lit(as_of).cast("timestamp")
    earlier = None
    if store.current("order_archive"):
        earlier = store.read("order_archive", "archived_orders").where(F.col("archived_at") != stamp)
        orders = orders.join(earlier.select("order_id"), "order_id", "left_anti")
    moved = maintenance.archived_orders(orders, as_of)
    published = store.publish("order_archive", {
        "archived_orders": moved if earlier is None else earlier.unionByName(moved),
        "live_orders": maintenance.live_orders(orders, as_of),
    })
    return published.read("archived_orders").where(F.col("archived_at") == stamp)


def keyed_update(spark: SparkSession, root: str) -> DataFrame:
    """Products patched from the latest update per key, written as a new table."""
    i = Inputs(spark, root)
    store = _store(spark, root)
    store.publish("patched_products", {
        "products": maintenance.keyed_update(i.core("products"), i.raw("change_log"))})
    return store.read("patched_products", "products")


def keyed_delete(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by product deletes; products and price history are rewritten without them."""
    i = Inputs(spark, root)
    log = i.raw("change_log")
    removed = maintenance.keyed_delete(i.core("products"), log)
    gone_products = removed.where(F.col("table_name") == "products").select(
        F.col("record_id").alias("product_id"))
    gone_history = removed.where(F.col("table_name") == "price_history").select(
        F.col("record_id").alias("log_id"))
    store = _store(spark, root)
    store.publish("after_deletes", {
        "products": i.core("products").join(gone_products, "product_id", "left_anti"),
        "price_history": maintenance.price_history(log).join(gone_history, "log_id", "left_anti"),
    })
    return removed


def backfill_nulls(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every value the backfill changes; orders and reviews are rewritten with them."""
    i = Inputs(spark, root)
    store = _store(spark, root)
    store.publish("backfilled", {
        "orders": maintenance.backfilled_orders(i.core("orders"), as_of),
        "reviews": maintenance.backfilled_reviews(i.core("reviews")),
    })
    return maintenance.backfill_nulls(i.core("orders"), i.core("reviews"), as_of)


def capture_product_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.capture_product_changes(Inputs(spark, root).raw("change_log"))


def capture_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.capture_customer_changes(Inputs(spark, root).raw("change_log"))


def capture_review_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.capture_review_changes(Inputs(spark, root).raw("change_log"))


def pending_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.pending_changes(Inputs(spark, root).raw("sync_queue"))


def reconcile_tables(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return changes.reconcile_products(i.raw("change_log"), i.core("products"))


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every entry; statuses and dead letters are written as one snapshot."""
    queue = Inputs(spark, root).raw("sync_queue")
    store = _store(spark, root)
    store.publish("sync_status", {"status": sync.entry_status(queue),
                                  "dead_letters": sync.dead_letters(queue)})
    return store.read("sync_status", "status")


def sync_customer_documents(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return sync.sync_customer_documents(
        documents.customer_documents(i.core("customers")), i.raw("sync_queue"), as_of)


def sync_product_documents(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    docs = documents.product_documents(i.core("products"), i.core("categories"), i.core("reviews"))
    return sync.sync_product_documents(docs, i.raw("sync_queue"), as_of)


def sync_review_documents(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    i = Inputs(spark, root)
    return sync.sync_review_documents(
        documents.review_documents(i.core("reviews")), i.raw("sync_queue"), as_of)
