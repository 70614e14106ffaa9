"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and label, the smallest node it is connected with, for every node in ``links`` (a, b).

    Large and small stars in turn: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows, until nothing changes. The number of turns grows with the logarithm
    of the graph's size. Each turn is written to the shared folder.
    """
    state = None
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        # Larger neighbours to the smallest one known.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then smaller neighbours, and the node itself.
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = written(
            large.join(small, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b").distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
