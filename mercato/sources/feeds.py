"""Reading the shop's input tables with explicit schemas.

Feeds keep their load position: the file path and the row index inside the
file, taken at the scan before any shuffle. "First sent wins" rules order rows
by that position (files by name, rows by position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schemas import INPUT_SCHEMAS

POSITION = "_load_position"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


def load_position() -> Column:
    """The row's place in the feed: file path first, then row index in the file."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw feed with its load position in the column ``_load_position``."""
    return read_table(spark, root, name).withColumn(POSITION, load_position())
