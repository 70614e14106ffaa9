"""A folder of published tables: snapshots made visible by markers, and append logs.

Parquet files cannot be updated in place, so every publish writes a new
snapshot folder holding all of its tables and then creates one empty marker
file named after it. The snapshot with the latest marker is the published one.
Creating a file is atomic on file systems and object stores alike, and nothing
is deleted or renamed, so there is no moment without a published snapshot.
A reader that needs several tables pins one snapshot (``Store.pinned``) and
sees either the previous tables or the new ones, never a mix.

Earlier snapshots are kept: jobs may still read them. Whoever runs the store
removes them by age.

Append logs (lineage, quality, price history) are written one run per
folder, ``run=<key>``; writing the same run again replaces that folder, so a
rerun never appends twice.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_published"


def run_key(*parts: object) -> str:
    """A stable name for one run of an append, derived from what identifies the run."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small text file, written by the driver."""
    fs, target = _fs(spark, path)
    stream = fs.create(target, True)
    stream.write(text.encode())
    stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, read by the driver."""
    fs, source = _fs(spark, path)
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    fs, parent = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(parent) if status.isDirectory()]


class Snapshot:
    """The tables of one published snapshot; later publishes do not change them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")


class Store:
    """Published tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # Snapshots -----------------------------------------------------------
    def current(self, group: str) -> str | None:
        """Folder of the published snapshot of ``group``, or None."""
        fs, markers = _fs(self.spark, f"{self.path}/{group}/{MARKERS}")
        if not fs.exists(markers):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(markers)]
        return f"{self.path}/{group}/{max(names)}" if names else None

    def new_snapshot(self, group: str) -> str:
        """A fresh, empty snapshot folder of ``group`` (not yet published)."""
        return f"{self.path}/{group}/snapshot={time.time_ns()}"

    def switch(self, group: str, folder: str) -> None:
        """Publish the snapshot in ``folder``: readers resolving ``group`` now see it."""
        fs, marker = _fs(self.spark, f"{self.path}/{group}/{MARKERS}/{folder.rstrip('/').rsplit('/', 1)[1]}")
        fs.create(marker, True).close()

    def publish(self, group: str, tables: Mapping[str, DataFrame],
                partition_by: Mapping[str, list[str]] | None = None) -> Snapshot:
        """Write ``tables`` into a new snapshot of ``group`` and switch to it."""
        folder = self.new_snapshot(group)
        for name, df in tables.items():
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(f"{folder}/{name}")
        self.switch(group, folder)
        return Snapshot(self.spark, folder)

    def pinned(self, group: str) -> Snapshot:
        """The snapshot of ``group`` published now, for reading several of its tables."""
        folder = self.current(group)
        if folder is None:
            raise FileNotFoundError(f"nothing published for {group}")
        return Snapshot(self.spark, folder)

    def read(self, group: str, name: str) -> DataFrame:
        """One table of ``group`` as published now."""
        return self.pinned(group).read(name)

    # Append logs ---------------------------------------------------------
    def append(self, log: str, run_key: str, df: DataFrame) -> None:
        """Write one run's rows of an append log, replacing that run if it exists."""
        df.write.mode("overwrite").parquet(f"{self.path}/logs/{log}/run={run_key}")

    def has_log(self, log: str) -> bool:
        fs, folder = _fs(self.spark, f"{self.path}/logs/{log}")
        return fs.exists(folder)

    def read_log(self, log: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/logs/{log}")
