"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its byte 2-, 3- and 4-grams (A-Z lower-cased, hashed
into ``BUCKETS`` rows), fed to a linear softmax. Embeddings and weights are learned together by
stochastic gradient descent in numpy on a bounded sample of labelled documents. Prediction reads
whole texts: embeddings times weights give each bucket one score per language, so a text of any
length is a sum over its n-grams.

Calibration: part of the sample is kept out of training; it sets the softmax temperature and the
score under which a prediction is rejected (``accepted`` false).

Defined results for odd rows: null texts and texts without a letter get ``und`` with score 0;
rows with a null language are never learned from; repeated rows are judged alike; an empty table
or one without labels gives ``und`` throughout.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.shared import text_buffer
from mercato.workers import ship_with_tasks

BUCKETS = 1 << 15
SLICE = 1 << 20
_MIX = np.uint32(2654435761)


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray       # (BUCKETS, languages): embeddings times weights
    bias: np.ndarray
    temperature: float
    least_score: float       # predictions under it are rejected


def _grams(data: np.ndarray) -> list[np.ndarray]:
    """Bucket of the 2-, 3- and 4-gram starting at each byte (shorter arrays for longer grams)."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(low) < 2:
        return []
    code = low[:-1] | low[1:] << np.uint32(8)
    out = [(code * _MIX) >> np.uint32(17)]
    if len(low) > 2:
        code = code[:-1] | low[2:] << np.uint32(16)
        out.append((code * _MIX + np.uint32(1)) >> np.uint32(17))
    if len(low) > 3:
        code = code[:-1] | low[3:] << np.uint32(24)
        out.append((code * _MIX + np.uint32(2)) >> np.uint32(17))
    return out


def _histogram(data: np.ndarray) -> np.ndarray:
    """How often each bucket occurs in a text, read slice by slice."""
    total = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data), SLICE):
        # Grams that begin in this slice may end in the next one.
        for size, grams in enumerate(_grams(data[start:start + SLICE + 3]), 2):
            total += np.bincount(grams[:SLICE], minlength=BUCKETS)
    return total


def _sample_features(batches):
    for batch in batches:
        data, bounds = text_buffer(batch.column(0))
        index, count = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            seen = _histogram(data[a:b])
            hit = np.flatnonzero(seen)
            index.append(hit.astype(np.int32))
            count.append((seen[hit] / max(seen.sum(), 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(index, pa.list_(pa.int32())), pa.array(count, pa.list_(pa.float32()))],
            names=["lang", "index", "share"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 2000,
          size: int = 16, epochs: int = 12, rate: float = 0.5, precision: float = 0.998, seed: int = 7) -> Model:
    """Fit the model on about ``sample_rows`` different texts, as many of each language as can be, and 20 at least.

    Texts are chosen by their hash, so equal tables give equal models, and count once however often they
    are repeated; languages with few texts are gone through more often. Predictions are
    accepted from the lowest score at which ``precision`` of the kept-out ones are right.
    """
    ship_with_tasks()
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not counts:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    each = max(20, sample_rows // len(counts))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 12) / float(1 << 52)
    chance = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))])
    sample = (
        rows.where(draw <= chance[F.col("lang")]).distinct()
        .select(F.col("text").cast("binary").alias("text"), "lang")
        .mapInArrow(_sample_features, "lang string, index array<int>, share array<float>")
        .limit(2 * each * len(counts)).toPandas()
    )
    languages = sorted(counts)
    target = sample["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy()
    index = [np.asarray(x, np.int64) for x in sample["index"]]
    share = [np.asarray(x, np.float32) for x in sample["share"]]
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(target))
    # One text of each language is always learned from.
    needed = order[np.unique(target[order], return_index=True)[1]]
    order = np.concatenate([order[~np.isin(order, needed)], needed])
    kept_out, learned = np.split(order, [min(len(order) // 5, len(order) - len(needed))])
    sizes = np.bincount(target[learned], minlength=len(languages))
    learned = np.repeat(learned, sizes.max() // sizes[target[learned]])

    embed = rng.normal(0, 0.3, (BUCKETS, size)).astype(np.float32)
    weights = rng.normal(0, 0.3, (size, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            if not len(index[i]):
                continue
            mean = share[i] @ embed[index[i]]
            logits = mean @ weights + bias
            grad = np.exp(logits - logits.max())
            grad /= grad.sum()
            grad[target[i]] -= 1
            back = weights @ grad
            weights -= step * np.outer(mean, grad)
            bias -= step * grad * 0.1
            # Averages have many small shares; a larger step keeps their embeddings moving.
            embed[index[i]] -= step * 50 * np.outer(share[i], back)
    scores = (embed @ weights).astype(np.float32)

    def logits_of(rows: np.ndarray) -> np.ndarray:
        return np.array([share[i] @ scores[index[i]] + bias for i in rows]).reshape(-1, len(languages))

    held = kept_out if len(kept_out) else learned
    out, truth = logits_of(held), target[held]
    temperature = min((1.0, 1.5, 2.0, 3.0, 5.0, 8.0),
                      key=lambda t: -np.log(_softmax(out / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    chosen = _softmax(out / temperature)
    sure, right = chosen.max(1), chosen.argmax(1) == truth
    least = next((t for t in (0.0, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
                  if (sure >= t).any() and right[sure >= t].mean() >= precision), 0.99)
    return Model(languages, scores, bias, float(temperature), least)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _predictor(model):
    """Batches of (key, text) to (key, language number, score)."""
    def run(batches):
        languages, scores, bias, temperature, _ = model.value
        # One column of bucket scores per language; the last bucket, of score 0, takes n-grams that cross texts.
        columns = [np.append(scores[:, k], 0).astype(np.float64) for k in range(len(languages))]
        for batch in batches:
            data, bounds = text_buffer(batch.column(1))
            lengths = np.diff(bounds)
            counted = sum(np.maximum(lengths - size + 1, 0) for size in (2, 3, 4))
            total = np.zeros((len(lengths), len(languages)))
            rows = np.flatnonzero(lengths)
            starts, stops = bounds[rows], bounds[rows + 1]
            for start in range(0, len(data), SLICE):
                stop = min(start + SLICE, len(data))
                first, last = np.searchsorted(starts, [start, stop - 1], "right") - 1
                for size, grams in enumerate(_grams(data[start:stop + 3]), 2):
                    grams = grams[:stop - start].astype(np.int32)
                    crossing = (stops[first:last + 1, None] - np.arange(1, size)).ravel() - start
                    grams[crossing[(crossing >= 0) & (crossing < len(grams))]] = BUCKETS
                    cuts = np.maximum(starts[first:last + 1] - start, 0)
                    cuts = cuts[cuts < len(grams)]
                    for k, column in enumerate(columns):
                        total[rows[first:first + len(cuts)], k] += np.add.reduceat(column[grams], cuts)
            chance = _softmax((total / np.maximum(counted, 1)[:, None] + bias) / temperature)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(chance.argmax(1).astype(np.int32)), pa.array(chance.max(1))],
                names=["key", "choice", "score"])
    return run


def predict(docs: DataFrame, model: Model, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """``key``, lang_pred, score (0 to 1) and accepted for every row."""
    ship_with_tasks()
    spark = docs.sparkSession
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    # A text without a letter is sent as null and needs no model.
    sent = docs.select(F.col(key).alias("key") if isinstance(key, str) else key.alias("key"),
                       F.when(lettered, F.col(text)).cast("binary").alias("text"))
    name = key if isinstance(key, str) else "key"
    if not model.languages:
        return sent.select(F.col("key").alias(name), F.lit("und").alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    kind = sent.schema["key"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(tuple(model))
    scored = sent.select(F.struct("key", F.col("text").isNotNull().alias("known")).alias("key"), "text").mapInArrow(
        _predictor(shared), f"key struct<key:{kind},known:boolean>, choice int, score double")
    names = F.array(*map(F.lit, model.languages))
    known = F.col("key.known")
    return scored.select(
        F.col("key.key").alias(name),
        F.when(known, F.get(names, "choice")).otherwise("und").alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
        (known & (F.col("score") >= model.least_score)).alias("accepted"))
