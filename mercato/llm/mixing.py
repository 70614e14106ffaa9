"""Mixing sources to target weights by temperature.

The share of a source in the mixture is its share of all tokens raised to an exponent and normalised: 1
leaves the corpus as it is, 0 makes all sources equal. Bisection finds the exponent that reaches a wanted
entropy without repeating any source more often than allowed.

The weights are then realised in passes over each source. Every pass is a permutation of the source's
documents in blocks of equal hash ranges; the last pass ends where the source's budget of tokens is spent. The
token counts of the blocks tell in which block that is, and only that block is ordered row by row. So no text
is shuffled, and a source may hold any part of the rows. ``position`` puts the passes of all sources side by
side: read in its order, every stretch of the mixture has the target weights.

Defined results for odd rows: rows without a source form a source of their own; a source without tokens is
passed once; rows that are equal in all hashed columns share their place; an empty table stays empty;
all input columns are kept, and added ones replace any of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.shared import written

BLOCK_BITS = 12
BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Number of words of a text, the measure of tokens used here."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words).cast("bigint")


def tempered(tokens: list[float], exponent: float) -> list[float]:
    total = sum(tokens)
    raised = [(t / total) ** exponent for t in tokens]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def repeats(tokens: list[float], weights: list[float]) -> float:
    """Passes over the most repeated source while the least repeated one is passed once."""
    passes = [w / t for w, t in zip(weights, tokens)]
    return max(passes) / min(passes)


def find_exponent(tokens: list[float], evenness: float, most_repeats: float) -> float:
    """The exponent nearest to 1 whose entropy is ``evenness`` of the greatest one, or else the
    lowest exponent that keeps to ``most_repeats``. Both measures fall as the exponent rises."""
    def lowest(fits) -> float:
        low, high = 0.0, 1.0
        if fits(low):
            return low
        for _ in range(50):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        return high

    wanted = evenness * math.log(len(tokens))
    allowed = lowest(lambda x: repeats(tokens, tempered(tokens, x)) <= most_repeats)
    even = lowest(lambda x: entropy(tempered(tokens, x)) <= wanted)
    return max(allowed, even)


def mix_sources(docs: DataFrame, tokens: Column, source: str = "source", key: str = "doc_id",
                evenness: float = 0.999, most_repeats: float = 2.0, budget: int | None = None) -> DataFrame:
    """``docs``, each row as often as its source is passed, with pass (from 0), position (0 to 1) and weight.

    ``budget`` is the number of tokens of the mixture; left out, it is the smallest with which every
    document is used at least once.
    """
    kept = [c for c in docs.columns if c not in ("pass", "position", "weight")]
    sized = written(docs.select(F.col(source).alias("_s"), F.col(key).alias("_k"), tokens.alias("_n")), "sizes")
    # One row per source.
    sums = [(r["_s"], r["t"]) for r in sized.groupBy("_s").agg(F.sum("_n").alias("t")).collect()]
    filled = [(s, t) for s, t in sums if t]
    plan = [(s, 1.0, 0.0) for s, t in sums if not t]
    if filled:
        amounts = [float(t) for _, t in filled]
        weights = tempered(amounts, find_exponent(amounts, evenness, most_repeats))
        total = budget or max(t / w for t, w in zip(amounts, weights))
        # A pass that lacks less than a millionth is whole.
        plan += [(s, round(w * total / t, 6), w) for (s, t), w in zip(filled, weights)]
    spark = docs.sparkSession
    kind = docs.schema[source].dataType.simpleString()
    passes = spark.createDataFrame(plan, f"_s {kind}, _p double, weight double").withColumn("_whole", F.floor("_p").cast("int"))

    def sent(table: DataFrame) -> DataFrame:
        """Tables of one row per source go to every executor unless there are very many sources."""
        return F.broadcast(table) if len(plan) <= BROADCAST_SOURCES else table

    # Where the last pass ends: first the block, then the row.
    place = F.shiftrightunsigned(F.xxhash64("_k", "_whole"), 1)
    block = F.shiftright("_o", 63 - BLOCK_BITS)
    last = (
        sized.withColumnRenamed("_s", "_t").join(sent(passes.where("_p > _whole")), F.col("_t").eqNullSafe(F.col("_s")))
        .select("_s", (F.col("_p") - F.col("_whole")).alias("_part"), "_n", place.alias("_o")).withColumn("_b", block))
    by_source = Window.partitionBy("_s")
    running = (
        last.groupBy("_s", "_part", "_b").agg(F.sum("_n").alias("_n"))
        .withColumn("_end", F.sum("_n").over(by_source.orderBy("_b")))
        .withColumn("_left", F.col("_part") * F.sum("_n").over(by_source) - F.col("_end") + F.col("_n")))
    ends = running.where("_left >= 0 AND _left < _n").select(F.col("_s").alias("_t"), F.col("_b").alias("_c"), "_left")
    inside = (
        last.join(ends, F.col("_s").eqNullSafe(F.col("_t")) & (F.col("_b") == F.col("_c")))
        .withColumn("_end", F.sum("_n").over(by_source.orderBy("_o"))).where("_end <= _left"))
    cuts = ends.join(inside.groupBy("_s").agg(F.max("_o").alias("_last")), F.col("_t").eqNullSafe(F.col("_s")), "left").select(
        "_t", F.coalesce("_last", F.shiftleft(F.col("_c"), 63 - BLOCK_BITS) - 1).alias("_cut"))
    ending = passes.join(cuts, F.col("_s").eqNullSafe(F.col("_t")), "left").select("_s", "_p", "_whole", "weight", "_cut")

    rows = docs.select(*kept, F.col(source).alias("_t"), F.col(key).alias("_k")).join(sent(ending), F.col("_t").eqNullSafe(F.col("_s")))
    times = F.col("_whole") + F.coalesce(place <= F.col("_cut"), F.lit(False)).cast("int")
    along = F.shiftrightunsigned(F.xxhash64("_k", "pass"), 1) / float(1 << 63)
    return (
        rows.where(times > 0).withColumn("pass", F.explode(F.sequence(F.lit(0), times - 1)))
        .select(*kept, "pass", ((F.col("pass") + along) / F.col("_p")).alias("position"), "weight"))
