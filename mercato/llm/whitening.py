"""Whitening of embeddings, fitted and applied once for each distinct vector.

Equal vectors are grouped first and keep their number of copies. The covariance is the sum, over distinct
vectors, of their centred outer products weighted by those numbers: a matrix product in each task, added
up by Spark. Its largest eigenvectors give the components. Each distinct vector is whitened once, and
the results are joined back to the rows.

Vectors are whole numbers, so sums and means are exact. Defined results for odd rows: vectors that are
null, empty or hold a null take no part; vectors of another length are fitted and whitened apart; a
direction without variance is no component, so vectors that are all equal give no rows; repeated rows
stand for themselves; an empty table gives no rows; only the id is carried over, so no column can clash.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.shared import written
from mercato.workers import ship_with_tasks

ROWS_AT_ONCE = 4096
#: Vectors with more than this share of all rows are joined without a shuffle: there are fewer than 1000.
HOT_SHARE = 1000
#: Beyond this, parts of vectors are held at the bound, so that their sums stay exact.
LARGEST = 1 << 52


def quantized(embedding: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """floor(``scale`` * c) + ``offset`` of every component, null for vectors with null or non-finite ones."""
    sound = ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))

    def whole(x: Column) -> Column:
        bounded = F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))
        return F.floor(bounded) + offset

    return F.when(sound, F.transform(embedding, whole))


def _stretches(batches, vector: int):
    """(rows, length, matrix) of bounded stretches of vectors of one length."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            lengths = np.asarray(part.column(vector).value_lengths())
            for width in np.unique(lengths):
                rows = part.take(pa.array(np.flatnonzero(lengths == width)))
                yield rows, int(width), np.asarray(rows.column(vector).flatten()).reshape(-1, width)


def _fits(largest: int) -> bool:
    return largest < 1 << 63


def _add_up(batches):
    """Each task's weight and weighted sum of every dimension, as exact numbers in text."""
    totals: dict[int, list] = {}
    for rows, width, matrix in _stretches(batches, 0):
        weight = np.asarray(rows.column(1))
        if not _fits(int(np.abs(matrix).max()) * int(weight.sum())):
            matrix, weight = matrix.astype(object), weight.astype(object)
        total = totals.setdefault(width, [0] * (width + 1))
        for i, more in enumerate([weight.sum(), *(weight @ matrix)]):
            total[i] += int(more)
    for width, total in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([width] * len(total)), pa.array(range(len(total))), pa.array(map(str, total), pa.string())],
            names=["width", "i", "total"])


def _multiply(centres: dict[int, np.ndarray]):
    """Each task's weighted sum of centred outer products, one row for each line of the matrix."""
    def run(batches):
        sums = {width: np.zeros((width, width)) for width in centres}
        for rows, width, matrix in _stretches(batches, 0):
            centred = matrix - centres[width]
            sums[width] += centred.T @ (centred * np.asarray(rows.column(1))[:, None])
        for width, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([width] * width), pa.array(range(width)), pa.array(list(total), pa.list_(pa.float64()))], names=["width", "i", "line"])
    return run


def _covariance(vectors: DataFrame, centres: dict[int, np.ndarray], weights: dict[int, int]) -> dict[int, np.ndarray]:
    """Covariance matrices by length; ``vectors`` has a vector and its weight."""
    lines = vectors.mapInArrow(_multiply(centres), "width bigint, i bigint, line array<double>")
    cells = lines.select("width", "i", F.posexplode("line").alias("j", "v")).groupBy("width", "i", "j").agg(F.sum("v").alias("v"))
    found = {width: np.zeros((width, width)) for width in centres}
    table = cells.toPandas()
    for width, cell in table.groupby("width"):
        found[width][cell["i"], cell["j"]] = cell["v"] / weights[width]
    return found


def _whiten(fits: dict[int, tuple[int, list[int], np.ndarray, np.ndarray]]):
    """Exact squared deviation from the mean, and the whitened vector, of each distinct vector."""
    def run(batches):
        for rows, width, matrix in _stretches(batches, 0):
            n, sums, centre, axes = fits[width]
            reach = n * (int(np.abs(matrix).max()) + 1) + max(map(abs, sums))
            exact = object if not _fits(reach) else np.int64
            off = matrix.astype(exact) * n - np.array(sums, exact)
            if exact is object or not _fits(int(np.abs(off).max()) ** 2 * width):
                off = off.astype(object)
            deviation = (off * off).sum(1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(1), rows.column(2), rows.column(3), pa.array([width] * len(matrix)),
                 pa.array(map(str, deviation), pa.string()), pa.array(list((matrix - centre) @ axes), pa.list_(pa.float64()))],
                names=["copies", "same", "same_too", "width", "deviation", "whitened"])
    return run


def whiten(rows: DataFrame, key: str, vector: str, components: int = 8, weigh_copies: bool = True) -> DataFrame:
    """Every row's whitened vector, its ``components`` of most variance first.

    ``vector`` names an array of long. Columns: ``key``; n, the weight of the fit; deviation, the sum over
    dimensions of (n * x - sum)^2 as decimal(38,0); whitened and explained, arrays with a value for each component;
    identity_error, how far the covariance of all whitened vectors is from the identity. With ``weigh_copies``
    a vector counts as often as it occurs, otherwise once.
    """
    ship_with_tasks()
    spark = rows.sparkSession
    sound = F.coalesce((F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull()), F.lit(False))
    # Two independent hashes stand for a vector in joins: 16 bytes for each row instead of all its numbers.
    same = [F.xxhash64("x").alias("same"), F.xxhash64(F.lit("again"), "x").alias("same_too")]
    good = rows.where(sound).select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("x"))
    distinct = written(good.groupBy("x").agg(F.count("*").alias("copies")).select("x", "copies", *same), "distinct")
    weighted = distinct.select("x", F.col("copies") if weigh_copies else F.lit(1).cast("bigint").alias("copies"))

    totals = weighted.mapInArrow(_add_up, "width bigint, i bigint, total string").groupBy("width", "i").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("width", "i").collect()
    sums: dict[int, list[int]] = {}
    for width, _, total in totals:
        sums.setdefault(width, []).append(int(total))
    weights = {width: s.pop(0) for width, s in sums.items()}
    centres = {width: np.array([float(Fraction(v, weights[width])) for v in s]) for width, s in sums.items()}
    covariances = _covariance(weighted, centres, weights) if sums else {}

    fits, explained = {}, {}
    for width, covariance in covariances.items():
        values, axes = np.linalg.eigh(covariance)
        order = np.argsort(-values)[:components]
        order = order[values[order] > max(values.max(), 0) * width * np.finfo(float).eps]
        fits[width] = (weights[width], sums[width], centres[width], axes[:, order] / np.sqrt(values[order]))
        explained[width] = values[order] / np.trace(covariance) if len(order) else values[order]
    done = written(distinct.select("x", "copies", "same", "same_too").mapInArrow(
        _whiten(fits), "copies bigint, same bigint, same_too bigint, width bigint, deviation string, whitened array<double>"), "whitened")

    # The whitened vectors' mean is zero.
    counted = F.col("copies") if weigh_copies else F.lit(1).cast("bigint").alias("copies")
    errors = {}
    for width, shares in explained.items():
        if found := len(shares):
            spread = _covariance(done.where(F.col("width") == width).select("whitened", counted),
                                 {found: np.zeros(found)}, {found: weights[width]})[found]
            errors[width] = float(np.abs(spread - np.eye(found)).max())
    fitted = spark.createDataFrame(
        [(w, weights[w], [float(v) for v in explained[w]], errors[w]) for w in errors],
        "width bigint, n bigint, explained array<double>, identity_error double")
    results = done.join(F.broadcast(fitted), "width").withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))

    by_hash = good.select("key", *same)
    limit = done.agg(F.sum("copies")).first()[0] or 0
    is_hot = F.col("copies") * HOT_SHARE > limit
    hot = F.broadcast(results.where(is_hot))
    joined = by_hash.join(hot, ["same", "same_too"]).unionByName(
        by_hash.join(F.broadcast(done.where(is_hot).select("same", "same_too")), ["same", "same_too"], "left_anti")
        .join(results.where(~is_hot), ["same", "same_too"]))
    return joined.select(F.col("key").alias(key), "n", "deviation", "whitened", "explained", "identity_error")
