"""Stored tables: snapshots, partitions, the order archive, lineage of failures and whole documents."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.config import store_for
from mercato.plans import jobs, upkeep
from mercato.plans.inputs import Inputs
from mercato.sources.store import Store
from tests.conftest import rows_of

UTC = dt.timezone.utc


def test_a_pinned_snapshot_survives_later_publishes(spark):
    store = Store(spark, store_for(spark, "made-up-root"))
    assert store.current("pair") is None
    with pytest.raises(FileNotFoundError):
        store.pinned("pair")
    store.publish("pair", {"a": spark.range(1), "b": spark.range(1)})
    before = store.pinned("pair")
    first = before.read("a").count()
    store.publish("pair", {"a": spark.range(2), "b": spark.range(2)})
    assert (first, before.read("b").count(), store.read("pair", "b").count()) == (1, 1, 2)


def test_partition_scan_returns_cleaned_orders_and_follows_as_of(spark, small):
    orders = Inputs(spark, small).core("orders")
    wanted = orders.where(F.year("order_date") == 2024).select("order_id", "customer_id", "order_date", "total_amount")
    assert rows_of(jobs.partition_scan(spark, small)) == rows_of(wanted)
    undated = orders.where("order_date IS NULL").count()
    later = jobs.partition_scan(spark, small, as_of=dt.datetime(2024, 12, 31, tzinfo=UTC))
    assert later.count() == wanted.count() + undated


@pytest.fixture
def own_store(spark, tmp_path):
    """A store for one test, so that its runs leave nothing behind for others."""
    usual = spark.conf.get("mercato.store.dir")
    spark.conf.set("mercato.store.dir", str(tmp_path))
    yield
    spark.conf.set("mercato.store.dir", usual)


def test_archive_keeps_the_stamps_of_earlier_runs(spark, small, own_store):
    early, late = dt.datetime(2024, 7, 1, tzinfo=UTC), dt.datetime(2025, 7, 1, tzinfo=UTC)
    first = upkeep.archive_old_orders(spark, small, early).count()
    second = upkeep.archive_old_orders(spark, small, late).count()
    again = upkeep.archive_old_orders(spark, small, late).count()
    store = Store(spark, store_for(spark, small)).pinned("order_archive")
    archive, live = store.read("archived_orders"), store.read("live_orders")
    assert first and second == again
    assert archive.count() == archive.select("order_id").distinct().count() == first + second
    assert archive.count() + live.count() == Inputs(spark, small).core("orders").count()


def test_a_failed_step_is_recorded_and_ends_the_refresh(spark, small, monkeypatch):
    def broken(cores):
        raise ValueError("made up for the test")

    monkeypatch.setattr(jobs, "warehouse_tables", broken)
    steps = {(r.source_system, r.status) for r in jobs.nightly_refresh(spark, small).collect()}
    assert steps == {("load_core_tables", "Success"), ("rebuild_partitioned_store", "Success"),
                     ("warehouse_refresh", "Failure")}


def test_find_documents_returns_every_pending_entity_with_a_document(spark, small):
    i = Inputs(spark, small)
    pending = {(r.queue_name, r.entity_id) for r in i.raw("sync_queue").where("sync_status = 'PENDING'").collect()}
    wanted = {("customer_profiles", r.customer_id) for r in i.core("customers").collect() if ("customer", r.customer_id) in pending}
    wanted |= {("product_catalog", r.product_id) for r in i.core("products").collect() if ("product", r.product_id) in pending}
    wanted |= {("reviews", r.review_id) for r in i.core("reviews").collect() if ("review", r.review_id) in pending}
    found = jobs.find_documents(spark, small).collect()
    assert len(found) == len(wanted) and {(r.collection, r.document_id) for r in found} == wanted
    shown = {"customer_profiles": "customer", "product_catalog": "product", "reviews": "review"}
    assert all([c for c in shown.values() if r[c] is not None] == [shown[r.collection]] for r in found)
