"""Approximate nearest neighbours by cosine, from randomly rotated one-bit codes.

The index holds, beside each vector, the signs of its randomly rotated unit vector as packed bits and
one scalar, how well the signs align with it. From these the cosine with any query is estimated, and
since the rotation is random, the error is known to stay within a bound nearly always. A vector is compared
exactly only where its estimate plus that bound reaches the query's k-th best so far. Every vector is
indexed, and every reported cosine is the exact one.

Defined results for odd rows: vectors that are null, empty, all zero or hold a null or non-finite
component take no part; vectors are compared with those of their own length; equal cosines rank by
id; rows that repeat id and vector count once; a query skips all rows with its own id, and an id
asked with several vectors gets the nearest of all; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.shared import scratch_path, written
from mercato.workers import ship_with_tasks

ROWS_AT_ONCE = 2048
PAIRS_AT_ONCE = 1 << 15
#: Standard deviations of the estimate that its error bound covers; beyond it lie 0.3% of all estimates.
SURE = 3.0
SEED = 20


def _rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, width]).standard_normal((width, width)))
    return q * np.where(np.diag(r) < 0, -1.0, 1.0)


def _by_width(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix) for each length among the vectors of a batch, bounded stretches at a time."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        vectors = batch.column(column).slice(start, ROWS_AT_ONCE)
        flat = np.asarray(vectors.flatten()).astype(np.float64)
        lengths = np.asarray(vectors.value_lengths())
        ends = np.cumsum(lengths)
        for width in np.unique(lengths):
            rows = np.flatnonzero(lengths == width)
            matrix = flat[(ends[rows] - width)[:, None] + np.arange(width)]
            # Scaling by a power of two is exact and keeps squares within the range of doubles.
            yield start + rows, np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1))[1][:, None])


def _encode(batches):
    rotations: dict[int, np.ndarray] = {}
    for batch in batches:
        codes, aligned = np.empty(batch.num_rows, object), np.empty(batch.num_rows)
        for rows, matrix in _by_width(batch, 1):
            width = matrix.shape[1]
            if width not in rotations:
                rotations[width] = _rotation(width)
            turned = matrix @ rotations[width] / np.linalg.norm(matrix, axis=1)[:, None]
            codes[rows] = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
            aligned[rows] = np.abs(turned).sum(1) / math.sqrt(width)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(codes, pa.binary()), pa.array(aligned)], names=[*batch.schema.names, "code", "aligned"])


def build_index(vectors: DataFrame, is_query: Column) -> DataFrame:
    """vec_id, embedding, asked, code and aligned of every sound vector, written to the shared folder."""
    ship_with_tasks()
    sound = F.exists("embedding", lambda x: x != 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asked"))
    kind = good.schema["embedding"].dataType.simpleString()
    return written(
        good.mapInArrow(_encode, f"vec_id bigint, embedding {kind}, asked boolean, code binary, aligned double"), "codes")


def _thinned(ids: np.ndarray, matrix: np.ndarray, most: int) -> np.ndarray:
    """Row numbers without repeated rows and without more than ``most`` ids, the smallest, of equal vectors."""
    same = np.unique(matrix.view(np.dtype((np.void, matrix.dtype.itemsize * matrix.shape[1]))).ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, same))
    same, ids = same[order], ids[order]
    fresh = np.append(True, (same[1:] != same[:-1]) | (ids[1:] != ids[:-1]))
    order, same = order[fresh], same[fresh]
    return order[np.arange(len(same)) - np.searchsorted(same, same) < most]


class _Nearest:
    """The k nearest vectors so far of each of a block of queries of one length."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        self.ids, self.matrix, self.k = ids, matrix, k
        self.norms = np.linalg.norm(matrix, axis=1)
        self.turned = (matrix @ _rotation(matrix.shape[1]) / self.norms[:, None]).astype(np.float32)
        self.least = np.full(len(ids), -np.inf)
        self.found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))

    def add(self, ids, matrix, codes, aligned) -> None:
        width = matrix.shape[1]
        signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
        scores = self.turned @ (signs / (aligned * math.sqrt(width)).astype(np.float32)[:, None]).T
        slack = SURE * np.sqrt(np.maximum(1 / aligned ** 2 - 1, 0) / max(width - 1, 1)).astype(np.float32) + 1e-5
        scores[self.ids[:, None] == ids] = -np.inf
        least = self.least
        if np.isneginf(least).any() and len(ids) > self.k:
            # Nothing to beat yet: k vectors of this stretch are sure to reach their lower bounds.
            sure = np.partition(scores - slack, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            least = np.where(np.isneginf(least), sure, least)
        query, row = np.nonzero((scores + slack >= least[:, None]) & (scores > -np.inf))
        norms = np.linalg.norm(matrix, axis=1)
        for start in range(0, len(query), PAIRS_AT_ONCE):
            q, r = query[start:start + PAIRS_AT_ONCE], row[start:start + PAIRS_AT_ONCE]
            cosines = np.einsum("ij,ij->i", self.matrix[q], matrix[r]) / (self.norms[q] * norms[r])
            self._keep(q, cosines, ids[r])

    def _keep(self, *more: np.ndarray) -> None:
        query, score, ids = (np.concatenate(pair) for pair in zip(self.found, more))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = score[place == self.k - 1]
        self.found = tuple(v[place < self.k] for v in (query, score, ids))


def _search(shared, k: int):
    def run(batches):
        blocks = {width: _Nearest(ids, matrix, k) for width, (ids, matrix) in shared.value.items()}
        for batch in batches:
            all_ids, aligned = np.asarray(batch.column(0)), np.asarray(batch.column(3))
            codes = batch.column(2)
            for rows, matrix in _by_width(batch, 1):
                block = blocks.get(matrix.shape[1])
                if block is None:
                    continue
                keep = _thinned(all_ids[rows], matrix, k + 1)
                rows, matrix = rows[keep], matrix[keep]
                packed = np.frombuffer(b"".join(codes.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1)
                block.add(all_ids[rows], matrix, packed, aligned[rows])
        for block in blocks.values():
            query, score, ids = block.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids[query]), pa.array(ids), pa.array(score)], names=["query_id", "vec_id", "score"])
    return run


def nearest(index: DataFrame, k: int = 5, queries_at_once: int = 2048) -> DataFrame:
    """query_id, rank (from 1), vec_id and score, the cosine, of the ``k`` nearest vectors found for each query.

    ``index`` comes from ``build_index``. Queries are worked off in blocks of about ``queries_at_once``,
    the only rows that pass through the driver at a time; each block's results are written to the shared folder.
    """
    spark = index.sparkSession
    queries = index.where("asked").select("vec_id", "embedding").distinct()
    blocks = math.ceil(queries.count() / queries_at_once)
    if not blocks:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    queries = written(queries.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks))), "queries")
    results = scratch_path(spark, "nearest")
    for number in range(blocks):
        block = queries.where(F.col("block") == number).select("vec_id", "embedding").toArrow().combine_chunks()
        held: dict[int, tuple[list, list]] = {}
        for batch in block.to_batches():
            ids = np.asarray(batch.column(0))
            for rows, matrix in _by_width(batch, 1):
                found = held.setdefault(matrix.shape[1], ([], []))
                found[0].append(ids[rows])
                found[1].append(matrix)
        shared = spark.sparkContext.broadcast({w: (np.concatenate(i), np.concatenate(m)) for w, (i, m) in held.items()})
        index.select("vec_id", "embedding", "code", "aligned").mapInArrow(
            _search(shared, k), "query_id bigint, vec_id bigint, score double").write.parquet(f"{results}/block={number}")
        shared.destroy()
    found = spark.read.schema("query_id bigint, vec_id bigint, score double").parquet(results).select(
        "query_id", "vec_id", "score")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
