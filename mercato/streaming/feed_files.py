"""Loading feed files into the core tables as they arrive, each file once.

A feed's files lie in folders ``<feed>/file=<number>``; a folder without rows is an empty file. A long file may lie
in pieces, folders in its own that are ordered by name. Streams, one for
each feed, stage what is new. Then all staged files that are next in number take effect together: their rows
are cleaned, and those whose id no earlier row had are added. Only the buckets of the core tables that the new ids
fall into are read, so earlier files are never loaded again. A file that comes before its turn waits.

The tables and the list of loaded files are published together, so a stop at any point repeats no file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.cleaning import ACCEPTED, SPECS, judge_feed, rejected_rows
from mercato.schemas import CORE_SCHEMAS, FEED_SCHEMAS
from mercato.sources.feeds import POSITION
from mercato.sources.keyed import Change, KeyedTables
from mercato.sources.store import Store, subfolders
from mercato.streaming.runner import read_batches, run_available, stream_table, write_batch

FILES = "table_name string, file_number int, staged_rows bigint, accepted_rows bigint, rejected_rows bigint"
_POSITION = T.StructType([T.StructField("file", T.StringType()), T.StructField("row", T.LongType())])


def tables(store: Store) -> KeyedTables:
    """The core tables and the list of loaded files, empty at first."""
    targets = KeyedTables(store, "loaded_feeds", {t: s.key for t, s in SPECS.items()} | {"files": "file_number"})
    if not targets.exists():
        spark = store.spark
        targets.replace({t: spark.createDataFrame([], CORE_SCHEMAS[t]) for t in SPECS}
                        | {"files": spark.createDataFrame([], FILES)})
    return targets


def _stage(spark: SparkSession, source: str, feed: str, state: str, max_files_per_trigger: int | None) -> DataFrame:
    """All rows of a feed staged so far, with their file's number and their place."""
    stream = stream_table(spark, f"{source}/{feed}", FEED_SCHEMAS[feed], max_files_per_trigger, with_position=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*FEED_SCHEMAS[feed].fieldNames(), POSITION), f"{state}/staged/{feed}", batch_id)

    run_available(stream, handle, f"{state}/checkpoints/{feed}")
    rows = read_batches(spark, f"{state}/staged/{feed}", T.StructType([*FEED_SCHEMAS[feed].fields, T.StructField(POSITION, _POSITION)]))
    path = F.col(POSITION)["file"]
    return rows.withColumns({"file_number": F.regexp_extract(path, r"/file=(\d+)/", 1).cast("int"),
                             "piece": F.regexp_extract(path, r"/file=\d+/(.*/)?[^/]*$", 1)})


def _add(held: DataFrame, rows: DataFrame) -> DataFrame:
    return held.unionByName(rows.select(*held.columns))


def load(spark: SparkSession, source: str, state: str, store: Store, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the files under ``source`` that are new and next in number; every loaded file with its counts.

    Rejected rows go to the ``feed_quarantine`` log of ``store`` with the names of the rules they break.
    """
    targets = tables(store)
    done = {r["table_name"]: r["last"] for r in targets.read("files").groupBy("table_name").agg(
        F.max("file_number").alias("last")).collect()}
    updates, counts, kept = {}, [], []
    for table, spec in SPECS.items():
        # Listed before the stream starts, which then reads all of them.
        offered = {int(name.split("=")[1]) for name in subfolders(spark, f"{source}/{spec.feed}") if name.startswith("file=")}
        staged = _stage(spark, source, spec.feed, state, max_files_per_trigger)
        first = last = done.get(table, 0) + 1
        while last in offered:
            last += 1
        if first == last:
            continue
        # A file offered twice was staged twice; the first copy of each piece counts.
        new = staged.where(F.col("file_number").between(first, last - 1))
        copies = new.groupBy("file_number", "piece").agg(F.min("batch").alias("batch"))
        file = F.concat(F.lpad(F.col("file_number").cast("string"), 10, "0"), F.lit("/"), "piece")
        place = F.struct(file.alias("file"), F.col(POSITION)["row"].alias("row"))
        new = new.join(copies, ["file_number", "piece", "batch"], "left_semi").withColumn(POSITION, place)
        judged = judge_feed(new, spec)
        held = targets.held(table, judged.where(ACCEPTED), spec.key).select(F.col(spec.key), F.lit(True).alias("_held"))
        judged = judged.join(held, spec.key, "left").withColumn(
            ACCEPTED, F.col(ACCEPTED) & F.col("_held").isNull()).drop("_held").persist()
        kept.append(judged)
        # Named for where it starts: a run after a failure starts there too, and replaces it.
        store.append("feed_quarantine", f"{table}-{first}", rejected_rows(judged, spec))
        updates[table] = Change(judged.where(ACCEPTED), spec.key, _add)
        number = F.substring_index(F.col(POSITION)["file"], "/", 1).cast("int").alias("file_number")
        counts.append(spark.range(first, last).select(F.col("id").cast("int").alias("file_number")).join(
            judged.groupBy(number).agg(F.count("*").alias("staged"), F.count_if(ACCEPTED).alias("accepted")), "file_number", "left"
        ).select(F.lit(table).alias("table_name"), "file_number", F.coalesce("staged", F.lit(0)).alias("staged_rows"),
                 F.coalesce("accepted", F.lit(0)).alias("accepted_rows"),
                 F.coalesce(F.col("staged") - F.col("accepted"), F.lit(0)).alias("rejected_rows")))
    if updates:
        targets.update(updates | {"files": Change(reduce(DataFrame.unionByName, counts), "file_number", _add)})
    for rows in kept:
        rows.unpersist()
    return targets.read("files")
