"""Approximate neighbours and whitening against plain numpy versions over the whole table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.near_search import build_index, nearest
from mercato.llm.whitening import quantized, whiten

SCHEMA = "vec_id bigint, embedding array<float>, score string, n string"


def near_by_brute_force(rows, k):
    """Per query id: [(vec_id, cosine)] over all sound vectors of its length."""
    sound = {(i, tuple(v)) for i, v, *_ in rows
             if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    result = {}
    for query, q in sound:
        if query % 50 == 0:
            scores = result.setdefault(query, {})
            for i, v in sound:
                if i != query and len(v) == len(q):
                    cosine = float(np.dot(np.float64(v), np.float64(q)) / np.linalg.norm(np.float64(v)) / np.linalg.norm(np.float64(q)))
                    scores[i] = max(cosine, scores.get(i, -2))
    return {q: sorted(s.items(), key=lambda x: (-round(x[1], 12), x[0]))[:k] for q, s in result.items()}


def odd_rows():
    """Made-up vectors: nulls, zeros, infinities, other lengths, and extreme sizes."""
    return [(1001, None), (1002, []), (1003, [None] * 16), (1004, [0.0] * 16), (1050, [float("nan")] * 16),
            (1006, [float("inf")] * 16), (1100, [1.0, 2.0, 3.0]), (1101, [1.0, 2.0, 2.5]), (None, [1.0] * 16),
            (1150, [7.0]), (1107, [1e-30] * 16), (1108, [1e30] * 16)]


def test_neighbours_are_found_with_exact_cosines(spark):
    random = np.random.default_rng(5)
    centres = random.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * random.standard_normal(16)).astype(np.float32).tolist()) for i in range(900)]
    # One vector shared by a third of all rows, some of them queries; and rows sent twice.
    rows += [(i, rows[3][1]) for i in range(2000, 2450)] + rows[:60] + odd_rows()
    rows = [(*r, "clash", "clash") for r in rows]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = {}
    for r in nearest(build_index(table, F.col("vec_id") % 50 == 0), queries_at_once=11).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    want = near_by_brute_force(rows, 5)
    assert {q for q, w in want.items() if w} == set(found)
    hits = total = 0
    for query, best in want.items():
        got = [found[query][rank] for rank in range(1, len(best) + 1)] if best else []
        total += len(best)
        hits += len({i for i, _ in got} & {i for i, _ in best})
        if [i for i, _ in got] == [i for i, _ in best]:
            assert [s for _, s in got] == pytest.approx([s for _, s in best], abs=1e-12)
    assert hits >= 0.98 * total
    # Ties go to the smallest ids, even among hundreds of copies.
    assert [found[2000][r][0] for r in range(1, 6)] == [3, 2001, 2002, 2003, 2004]


def test_no_queries_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", "")], SCHEMA)
    assert nearest(build_index(table, F.lit(False))).count() == 0
    assert nearest(build_index(table.limit(0), F.lit(True))).count() == 0
    assert nearest(build_index(table, F.lit(True))).count() == 0


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_numpy(spark, weigh_copies):
    random = np.random.default_rng(6)
    mixed = random.standard_normal((6, 6))
    rows = [(i, (random.standard_normal(6) @ mixed).astype(np.float32).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 2200)]
    kept = rows + rows[:40]
    left_out = [(3001, None), (3002, [None] * 6), (3003, [float("nan")] * 6), (3004, []), (3005, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, "", "") for r in kept + left_out], SCHEMA).select(
        "vec_id", quantized(F.col("embedding")).alias("x"), "score", "n").repartition(5)
    result = whiten(table, "vec_id", "x", components=4, weigh_copies=weigh_copies).collect()

    x = np.floor(np.array([v for _, v in kept], np.float64) * 1024).astype(np.int64) + 100_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    whitened = (x - total / n) @ axes[:, :4] / np.sqrt(values[:4])
    want = sorted(zip([i for i, _ in kept], map(int, ((n * x - total) ** 2).sum(1)), whitened.tolist()))
    got = sorted((r["vec_id"], int(r["deviation"]), r["whitened"]) for r in result)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    signs = np.sign(np.array(got[0][2]) * np.array(want[0][2]))
    assert np.allclose(np.array([g[2] for g in got]) * signs, np.array([w[2] for w in want]), atol=1e-8)
    assert result[0]["n"] == n and result[0]["explained"] == pytest.approx(values[:4] / values.sum())
    assert result[0]["identity_error"] < 1e-9


def test_whitening_of_vectors_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id bigint, x array<bigint>")
    assert whiten(table, "vec_id", "x").count() == 0
    assert whiten(table.limit(0), "vec_id", "x").count() == 0


def test_whitening_keeps_sums_exact_beyond_64_bits(spark):
    big = 1 << 52
    rows = [(1, [big, 0]), (2, [-big, 3]), (3, [0, 9])]
    table = spark.createDataFrame(rows, "vec_id bigint, x array<bigint>")
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten(table, "vec_id", "x").collect()}
    assert got == {i: (3 * x) ** 2 + (3 * y - 12) ** 2 for i, (x, y) in rows}
