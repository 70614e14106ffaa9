"""Turning the row-change stream into sync-queue entries and price history.

Each micro-batch runs the batch capture rules on its changes and writes the
entries of the three queues, payloads included, and the price-history rows into folders named by
the batch id. The entries have the layout of the sync queue, so a document sync can follow them. The stream keeps no state, so no watermark can drop a change
that arrives late; reading back keeps one row per (queue, seq), so a copy that
arrives in the same or another batch cannot yield a second entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.changes import queue_entries
from mercato.operators.maintenance import price_history
from mercato.schemas import CHANGE_LOG, SYNC_QUEUE
from mercato.streaming.runner import read_batches, run_available, stream_table, write_batch

HISTORY_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()), T.StructField("product_id", T.LongType()),
    T.StructField("old_price", T.DecimalType(10, 2)), T.StructField("new_price", T.DecimalType(10, 2)),
    T.StructField("change_timestamp", T.TimestampType()),
])


def capture(spark: SparkSession, change_log_path: str, folder: str,
            max_files_per_trigger: int | None = None) -> None:
    """Capture every change not seen by an earlier run, then stop."""
    stream = stream_table(spark, change_log_path, CHANGE_LOG, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*CHANGE_LOG.fieldNames()).persist()
        write_batch(queue_entries(batch), entries_path(folder), batch_id)
        write_batch(price_history(batch), f"{folder}/price_history", batch_id)
        batch.unpersist()

    run_available(stream, handle, f"{folder}/checkpoint")


def entries_path(folder: str) -> str:
    """Where ``capture`` appends the queue entries."""
    return f"{folder}/entries"


def captured_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every captured entry once; its queue_id is the change's seq."""
    return read_batches(spark, entries_path(folder), SYNC_QUEUE).drop("batch").dropDuplicates(["queue_name", "queue_id"])


def captured_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/price_history", HISTORY_SCHEMA).drop("batch") \
        .dropDuplicates(["log_id"])
