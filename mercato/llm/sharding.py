"""Sharding by a hierarchical weighted hash tree.

Shards hang in a tree of regions and racks. A row starts at the root: every region draws a number for the
row's key, an exponential variable whose rate is the summed weight of the region's shards, and the least draw
wins. The racks of that region alone draw next, then the shards of that rack. So a row hashes once for each child on
its path and not for every shard. Changing a weight moves rows into or out of the subtrees that hold the shard; within
all others every row keeps its place. A new shard added as a region of its own takes rows only into itself.

Only built-in functions are used. Defined results for odd rows: a null key is a key like any
other, rows with equal keys share a shard, an empty table stays empty; all input columns but
``shard`` and ``slot`` are kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: region -> rack -> shard number -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, filled rack by rack and region by region."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_new_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own so that no other rows move."""
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _winner(key: Column, path: str, weights: Mapping[object, float]) -> Column:
    """The place among ``weights`` of the child with the least draw."""
    draws = []
    for at, (child, weight) in enumerate(weights.items()):
        # 52 bits of the hash as a number strictly between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{child}"), key), 12).cast("double")
        draws.append(F.struct((-F.log((bits + 0.5) / float(1 << 52)) / F.lit(float(weight))).alias("draw"), F.lit(at).alias("at")))
    return F.least(*draws)["at"] if len(draws) > 1 else F.lit(0)


def _descend(chosen: Column, branches: list[Column]) -> Column:
    """The branch that was chosen; the others are not evaluated."""
    result = branches[-1]
    for at in reversed(range(len(branches) - 1)):
        result = F.when(chosen == at, branches[at]).otherwise(result)
    return result


def place(rows: DataFrame, key: str, tree: Tree, name: str = "shard") -> DataFrame:
    """``rows`` with the shard of each row's key as int column ``name``. Weights must be positive."""
    regions = {region: sum(sum(shards.values()) for shards in racks.values()) for region, racks in tree.items()}
    rack = [_winner(F.col("_key"), region, {r: sum(shards.values()) for r, shards in racks.items()}) for region, racks in tree.items()]
    shard = [
        _descend(F.col("_rack"), [
            F.get(F.array(*map(F.lit, shards)), _winner(F.col("_key"), f"{region}/{r}", shards)) for r, shards in racks.items()])
        for region, racks in tree.items()]
    kept = [c for c in rows.columns if c != name]
    return (
        rows.select(F.struct(*kept).alias("_row"), F.col(key).alias("_key"))
        .withColumn("_region", _winner(F.col("_key"), "", regions))
        .withColumn("_rack", _descend(F.col("_region"), rack))
        .select("_row.*", _descend(F.col("_region"), shard).cast("int").alias(name))
    )


def number_slots(placed: DataFrame, key: str, rows_per_group: int = 1_000_000) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    A shard's rows are numbered in groups dealt by a hash of the whole row; each group starts
    where the counts of the earlier ones end. Groups grow in number, not in size, with the table.
    """
    groups = max(64, placed.count() // rows_per_group)
    kept = [c for c in placed.columns if c != "slot"]
    dealt = placed.select(*kept).withColumn("_g", F.pmod(F.xxhash64(*kept), F.lit(groups)).cast("int"))
    counts = dealt.groupBy("shard", "_g").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_g", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_g").orderBy(key)
    return (
        dealt.withColumn("_i", F.row_number().over(order))
        .join(offsets, ["shard", "_g"])
        .select(*kept, (F.col("_start") + F.col("_i") - 1).alias("slot"))
    )
