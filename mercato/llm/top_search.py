"""Exact top-k vector search by distributed histogram selection.

All candidates are scored against a block of queries by one matrix product per batch. Instead of
gathering scores, each task counts them per query in a histogram over the range that can still hold
the k-th value; the summed histograms narrow that range, pass by pass, to a single score. A last pass
keeps only what reaches it, and of equal scores the smallest ids.

Components are integers, floor(scale * x), so scores are exact. Defined results for odd rows:
vectors that are null, empty or hold a null or non-finite component take no part; vectors are compared
with those of their own length; equal vectors rank by id; repeated rows stand for themselves, and a query only skips
rows with its own id; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.workers import ship_with_tasks

BINS = 1024
ROWS_AT_ONCE = 2048


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width).astype(np.float64)


def _scores(batches, queries):
    """(ids, scores, own) per bounded stretch of candidates; scores are whole numbers below 2^53."""
    ids, vectors = queries
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            keys = np.asarray(rows.column(0))
            yield keys, vectors @ _matrix(rows.column(1), vectors.shape[1]).T, keys[None, :] == ids[:, None]


def _count(shared, lows: np.ndarray, width: np.ndarray):
    def run(batches):
        queries = shared.value
        total = np.zeros((len(lows), BINS + 1), np.int64)
        at = np.arange(len(lows))[:, None] * (BINS + 1)
        for _, scores, own in _scores(batches, queries):
            # The last bin counts all scores above the range, those below it are dropped.
            place = np.floor((scores - lows[:, None]) / width[:, None])
            keep = (place >= 0) & ~own
            total += np.bincount((np.minimum(place, BINS) + at)[keep].astype(np.int64), minlength=total.size).reshape(total.shape)
        query, bins = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bins), pa.array(total[query, bins])], names=["q", "bin", "n"])
    return run


def _select(shared, least: np.ndarray, k: int):
    def run(batches):
        queries = shared.value
        best: list[np.ndarray] = [np.zeros((0, 2)) for _ in least]

        def cut(rows):
            return rows[np.lexsort((rows[:, 1], -rows[:, 0]))[:k]]

        for keys, scores, own in _scores(batches, queries):
            query, column = np.nonzero((scores >= least[:, None]) & ~own)
            found = np.stack([scores[query, column].astype(np.int64), keys[column]], 1)
            for part in np.split(np.arange(len(query)), np.flatnonzero(np.diff(query)) + 1) if len(query) else []:
                q = query[part[0]]
                best[q] = cut(np.concatenate([best[q].astype(np.int64), found[part]]))
        rows = [np.column_stack([np.full(len(b), queries[0][q]), b]) for q, b in enumerate(best) if len(b)]
        if rows:
            all_rows = np.concatenate(rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(all_rows[:, 0]), pa.array(all_rows[:, 2]), pa.array(all_rows[:, 1])],
                names=["query_id", "vec_id", "score"])
    return run


def _search(candidates: DataFrame, asked: DataFrame, longest: float, k: int, queries_at_once: int) -> list[DataFrame]:
    """The best matches of each block of queries among vectors of one length, at most ``k`` a task and query."""
    spark = candidates.sparkSession
    results, last = [], None
    while True:
        block = (asked if last is None else asked.where(F.col("vec_id") > last)).limit(queries_at_once).toPandas()
        if block.empty:
            break
        # Rows that repeat an id may be cut by the block's end; the next block starts after that id.
        last = int(block["vec_id"].iloc[-1])
        if len(block) == queries_at_once and block["vec_id"].iloc[0] != last:
            block = block[block["vec_id"] < last]
            last = int(block["vec_id"].iloc[-1])
        block = block.drop_duplicates("vec_id")
        ids, matrix = block["vec_id"].to_numpy(), np.stack(block["v"]).astype(np.float64)
        shared = spark.sparkContext.broadcast((ids, matrix))
        # No inner product exceeds the product of the lengths.
        reach = np.ceil(np.sqrt((matrix ** 2).sum(1) * longest)) + 1
        lows, step = -reach, np.ceil((2 * reach + 1) / BINS)
        while True:
            counts = candidates.mapInArrow(_count(shared, lows, step), "q bigint, bin bigint, n bigint") \
                .groupBy("q", "bin").agg(F.sum("n").alias("n")).toPandas()
            table = np.zeros((len(ids), BINS + 1), np.int64)
            table[counts["q"], counts["bin"]] = counts["n"]
            above = table[:, ::-1].cumsum(1)[:, ::-1]
            # The highest bin at or above which k scores lie; the lowest bin where there are fewer.
            holds = np.maximum((above >= k).sum(1) - 1, 0)
            lows = lows + holds * step
            if (step <= 1).all():
                break
            step = np.ceil(step / BINS)
        results.append(candidates.mapInArrow(_select(shared, lows, k), "query_id bigint, vec_id bigint, score bigint"))
    return results


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                queries_at_once: int = 2048) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` highest inner products.

    ``vectors`` has vec_id and embedding. Queries are worked off in blocks of ``queries_at_once``,
    the most that is ever sent to the executors.
    """
    ship_with_tasks()
    spark = vectors.sparkSession
    sound = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull())
    whole = good.where(F.size("embedding") > 0).select(
        "vec_id", is_query.alias("asked"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    squares = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    widths = whole.groupBy(F.size("v").alias("width")).agg(
        F.max(squares).alias("longest"), F.max("asked").alias("asked")).where("asked").orderBy("width").collect()
    results = []
    for width, longest, _ in widths:
        alike = whole.where(F.size("v") == width)
        results += _search(alike.select("vec_id", "v"), alike.where("asked").select("vec_id", "v").orderBy("vec_id"),
                           longest, k, queries_at_once)
    if not results:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.unionAll(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
