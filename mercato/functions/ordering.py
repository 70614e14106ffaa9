"""Consecutive row numbers over a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None,
                start: int = 1) -> DataFrame:
    """``df`` with ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order. Rows are range-partitioned on it, each
    partition counts its rows, and a running sum over the (few) partition counts
    gives every partition its offset. Only one row per partition ever meets in
    one place, so the numbering scales with the data.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        # Range bounds are sampled anew whenever the plan runs; counts and rows must see the same ones.
        .checkpoint()
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within) + (start - 1)).cast("long"))
        .drop("_part", "_offset")
    )
