"""Loading feeds file by file gives the same core tables as loading them at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.cleaning import SPECS
from mercato.plans import jobs
from mercato.plans.inputs import Inputs
from mercato.schemas import FEED_SCHEMAS
from mercato.sources.feeds import POSITION
from mercato.sources.store import Store
from mercato.streaming import feed_files
from tests.conftest import rows_of


def test_files_loaded_in_any_order_and_twice_equal_one_load(spark, data_dir, tmp_path):
    root, source = f"{data_dir}/odd", f"{tmp_path}/files"
    i = Inputs(spark, root)

    def deliver(*numbers):
        """Quarters of every feed; the fifth file is empty."""
        for spec in SPECS.values():
            rows = i.raw(spec.feed)
            quarter = -(-rows.count() // 4)
            for n in numbers:
                rows.where(F.floor(F.col(POSITION)["row"] / quarter) == n - 1).select(*FEED_SCHEMAS[spec.feed].fieldNames()) \
                    .coalesce(1).write.mode("overwrite").parquet(f"{source}/{spec.feed}/file={n}")

    store = Store(spark, f"{tmp_path}/store")

    def load():
        return {(r.table_name, r.file_number): r for r in feed_files.load(spark, source, f"{tmp_path}/state", store).collect()}

    deliver(1, 3)
    assert {n for _, n in load()} == {1}  # the third file waits for the second
    deliver(2, 1)
    assert {n for _, n in load()} == {1, 2, 3}
    deliver(4, 5)
    files = load()
    assert load() == files and len(files) == 5 * len(SPECS)
    tables = feed_files.tables(store)
    quarantined = {r.table_name: r["count"] for r in store.read_log("feed_quarantine").groupBy("table_name").count().collect()}
    totals = {r.table_name: r for r in jobs.load_core_tables(spark, root).collect()}
    for table, spec in SPECS.items():
        assert rows_of(tables.read(table)) == rows_of(i.core(table))
        mine = [files[table, n] for n in range(1, 6)]
        assert sum(r.staged_rows for r in mine) == totals[table].staged_rows and mine[4].staged_rows == 0
        assert sum(r.accepted_rows for r in mine) == totals[table].accepted_rows
        assert sum(r.rejected_rows for r in mine) == quarantined.get(table, 0) == totals[table].rejected_rows


def test_pieces_of_a_file_that_arrive_apart_are_all_loaded(spark, tmp_path):
    """A made-up feed file lies in two pieces, and every micro-batch reads one of them; the other feeds are empty."""
    for spec in SPECS.values():
        rows = [(1, "Garden"), (2, "Toys"), (2, "Late copy"), (3, "Books")] if spec.feed == "shop_categories" else []
        for piece in range(2):
            spark.createDataFrame(rows[2 * piece:2 * piece + 2], FEED_SCHEMAS[spec.feed]).coalesce(1).write.parquet(
                f"{tmp_path}/files/{spec.feed}/file=1/piece={piece}")
    store = Store(spark, f"{tmp_path}/store")
    files = feed_files.load(spark, f"{tmp_path}/files", f"{tmp_path}/state", store, max_files_per_trigger=1).collect()
    assert {(r.staged_rows, r.accepted_rows) for r in files if r.table_name == "categories"} == {(4, 3)}
    assert sorted(tuple(r) for r in feed_files.tables(store).read("categories").collect()) == [(1, "Garden"), (2, "Toys"), (3, "Books")]
