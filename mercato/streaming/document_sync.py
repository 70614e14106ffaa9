"""Draining a sync queue into stored document collections as a stream.

Per micro-batch every PENDING entry gets its outcome (COMPLETED, or FAILED when its payload is null) in
``status/batch=<id>``, failed entries also in ``dead_letters/batch=<id>``, and the last applicable
entry of each entity is merged into the collection of its queue. A document remembers the last entry
applied to it and skips that and earlier ones, so neither the split into batches, nor late entries, nor
a batch that is run again after a failure change the result.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators import sync
from mercato.schemas import SYNC_QUEUE
from mercato.sources.keyed import Change, KeyedTables
from mercato.sources.store import Store
from mercato.streaming.runner import read_batches, run_available, stream_table, write_batch

STATUS_SCHEMA = T.StructType([
    T.StructField("queue_id", T.LongType()), T.StructField("queue_name", T.StringType()),
    T.StructField("entity_id", T.LongType()), T.StructField("status", T.StringType()),
])


def collections(store: Store, group: str) -> KeyedTables:
    """The document collections stored under ``group``."""
    return KeyedTables(store, group, dict(sync.COLLECTIONS.values()))


def load(targets: KeyedTables, documents: dict[str, DataFrame]) -> None:
    """Fill the collections from ``documents``, untouched by any entry."""
    targets.replace({name: docs.withColumns({
        "last_synced_at": F.lit(None).cast("timestamp"), sync.LAST_ENTRY: F.lit(None).cast("bigint")})
        for name, docs in documents.items()})


def drain(spark: SparkSession, queue_path: str, folder: str, targets: KeyedTables, as_of: dt.datetime,
          max_files_per_trigger: int | None = None) -> None:
    """Apply every queue entry not seen by an earlier run to ``targets``, then stop."""
    stream = stream_table(spark, queue_path, SYNC_QUEUE, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pending = batch.where(F.col("sync_status") == "PENDING").persist()
        write_batch(sync.entry_status(pending), f"{folder}/status", batch_id)
        write_batch(sync.dead_letters(pending), f"{folder}/dead_letters", batch_id)
        targets.update({
            name: Change(sync.last_applicable(pending, queue), "entity_id",
                         partial(sync.apply_entries, queue=queue, as_of=as_of))
            for queue, (name, _) in sync.COLLECTIONS.items()})
        pending.unpersist()

    run_available(stream, handle, f"{folder}/checkpoint")


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every PENDING entry read so far; an entry delivered twice has one."""
    return read_batches(spark, f"{folder}/status", STATUS_SCHEMA).drop("batch").distinct()
