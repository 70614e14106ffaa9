"""Round trips and rules checked row by row: CSV write and stage, consecutive
numbering, partition assignment and pruning, and nested documents."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercato.functions.ordering import number_rows
from mercato.operators import documents
from mercato.plans import jobs, reporting
from mercato.schemas import FEED_NAMES
from mercato.sources.csv import count_lines, stage_csv, write_csv
from tests.conftest import rows_of

# Made-up feed rows with every kind of awkward text a CSV field can hold.
AWKWARD = [
    ("1", "plain", "x"),
    ("2", "a, comma", 'a "quoted" word'),
    ("3", "two\nlines", "carriage\r\nreturn"),
    ("4", "", None),
    ("5", None, ""),
    ("6", "  padded  ", "ünïcødé ✓"),
    ("7", '"', ","),
    ("8", "trailing comma,", "\n"),
]


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_csv_round_trip_is_exact(spark, line_sep):
    cols = ["id", "a", "b"]
    rows = AWKWARD * 3
    df = spark.createDataFrame([(str(i),) + r[1:] for i, r in enumerate(rows)], "id string, a string, b string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    write_csv(df.repartition(3), path, line_sep)
    staged = stage_csv(spark, path, cols, "feed").orderBy("line_number").collect()
    assert [r.line_number for r in staged] == list(range(1, len(rows) + 1))
    assert sorted(tuple(r.fields) for r in staged) == sorted((str(i),) + r[1:] for i, r in enumerate(rows))
    assert all(r.table_name == "feed" for r in staged)
    assert count_lines(spark, path, cols).first().data_lines == len(rows)


def test_csv_stage_keeps_file_order(spark):
    df = spark.createDataFrame([(str(i), f"v{i}", None) for i in range(50)], "id string, a string, b string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    write_csv(df.coalesce(1), path)
    staged = stage_csv(spark, path, ["id", "a", "b"], "feed").orderBy("line_number").collect()
    assert [r.fields[0] for r in staged] == [str(i) for i in range(50)]


def test_numbering_is_consecutive_in_order(spark):
    rows = [(i % 17, f"k{i % 5}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    got = number_rows(df, [F.col("a"), F.col("b").desc(), F.col("c")], "n", partitions=7, start=10)
    expected = sorted(rows, key=lambda r: (r[0], [-ord(ch) for ch in r[1]], r[2]))
    actual = sorted((r.n, (r.a, r.b, r.c)) for r in got.collect())
    assert [n for n, _ in actual] == list(range(10, 1010))
    assert [r for _, r in actual] == expected


def test_numbering_has_no_gaps_over_many_rows_with_other_columns(spark):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("k"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 3).alias("payload"))
    got = number_rows(df, [F.col("k")], "n", partitions=9)
    low, high, distinct = got.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first()
    assert (low, high, distinct) == (1, 200_000, 200_000)


def _year_rule(d: dt.date) -> str:
    if d.year < 2023:
        return "p_orders_2022"
    return f"p_orders_{d.year}" if d.year <= 2025 else "p_orders_future"


def _zip_rule(z: str | None) -> str:
    if z is None:
        return "p_zip0"
    for i, bound in enumerate(f"{d}0000" for d in range(1, 10)):
        if z < bound:
            return f"p_zip{i + 1}"
    return "p_zip0"


def test_partitions_follow_their_rules(spark, data_dir):
    root = f"{data_dir}/odd"
    orders = jobs.partition_orders_by_year(spark, root).collect()
    assert len({r.order_id for r in orders}) == len(orders) == reporting.clean_orders(spark, root).count()
    assert all(r.partition_name == _year_rule(r.order_date) for r in orders)

    customers = jobs.partition_customers_by_zip(spark, root).collect()
    assert len({r.customer_id for r in customers}) == len(customers)
    assert all(r.partition_name == _zip_rule(r.zipcode) for r in customers)

    reviews = jobs.partition_reviews_by_rating(spark, root).collect()
    lists = {1: "p_poor_reviews", 2: "p_poor_reviews", 3: "p_average_reviews",
             4: "p_good_reviews", 5: "p_good_reviews", 0: "p_unrated"}
    assert all(r.partition_name == lists[int(r.rating)] for r in reviews)

    stats = {(r.table_name, r.partition_name): r for r in jobs.partition_stats(spark, root).collect()}
    counted = {}
    for table, assigned in (("orders", orders), ("customers", customers), ("reviews", reviews)):
        for r in assigned:
            counted[(table, r.partition_name)] = counted.get((table, r.partition_name), 0) + 1
    for key, row in stats.items():
        count = next(v for k, v in row.asDict().items() if k.endswith("rows") or k == "row_count")
        assert count == counted.get(key, 0), key


def test_partition_scan_reads_one_partition(spark, data_dir):
    root = f"{data_dir}/odd"
    scanned = jobs.partition_scan(spark, root, "p_orders_2024")
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "p_orders_2024" in plan
    expected = sorted(r.order_id for r in jobs.partition_orders_by_year(spark, root).collect()
                      if r.partition_name == "p_orders_2024")
    assert sorted(r.order_id for r in scanned.collect()) == expected


def test_customer_documents_flatten_back(spark, data_dir):
    root = f"{data_dir}/odd"
    customers = reporting.clean_customers(spark, root)
    docs = documents.customer_documents(customers)
    back = docs.select(
        F.col("customer_id_sql").alias("customer_id"), "full_name", "email",
        "location.city", "location.state", F.to_date("registration_date").alias("registration_date"),
        F.size("recent_activity_log").alias("events"))
    expected = customers.select(
        "customer_id", F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), "email",
        "city", "state", "registration_date", F.lit(0).alias("events"))
    assert rows_of(back) == rows_of(expected)


def test_staged_lines_keep_the_order_of_several_feed_files(spark, small, tmp_path):
    """A feed sent as a small file and then a large one is staged in that order."""
    for feed in FEED_NAMES:
        shutil.copy(f"{small}/{feed}.parquet", tmp_path)
    sent = pq.read_table(f"{small}/shop_reviews.parquet")
    (tmp_path / "shop_reviews.parquet").unlink()
    (tmp_path / "shop_reviews.parquet").mkdir()
    pq.write_table(sent.slice(0, 5), tmp_path / "shop_reviews.parquet/part-0.parquet")
    pq.write_table(sent.slice(5), tmp_path / "shop_reviews.parquet/part-1.parquet")
    staged = jobs.csv_stage(spark, str(tmp_path)).where("table_name = 'shop_reviews'").orderBy("line_number").collect()
    assert [r.line_number for r in staged] == list(range(1, sent.num_rows + 1))
    assert [int(r.fields[0]) if r.fields[0] else None for r in staged] == sent["review_id"].to_pylist()
