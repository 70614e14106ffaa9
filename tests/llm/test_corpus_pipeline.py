"""The corpus steps one after the other over made-up documents, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm.shared import written

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(rng: random.Random, words: int) -> str:
    """Made-up text with as many common words as English has."""
    own = ("".join(rng.choices("abdeilnorstu", k=rng.randint(4, 8))) for _ in range(words))
    return " ".join(rng.choice(["the", "of", "and", "to", "that", "with"]) if i % 3 == 0 else w for i, w in enumerate(own))


def steps(spark, rows) -> dict:
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
    results = {}
    for name, step in corpus_pipeline.STAGES:
        docs = results[name] = written(step(spark, docs, ""), "test")
    return results


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    passage, copied = prose(rng, 70), prose(rng, 200)
    return [
        (1, None, "web"), (2, "", "web"), (3, "# $ % " * 40, "web"), (4, "too short", None),
        (10, copied, "web"), (11, copied + " end", "web"), (12, copied, "news"), (12, copied, "news"),
        (20, f"{prose(rng, 90)} {passage} {prose(rng, 90)}", "web"),
        (21, f"{prose(rng, 90)} {passage} {prose(rng, 90)}", "news"),
        *((i, prose(rng, 150), "web") for i in range(30, 40)), (40, prose(rng, 1500), None),
    ]


def test_each_step_works_on_what_the_one_before_kept(spark, rows):
    results = steps(spark, rows)
    clean = {20, 21, *range(30, 41)}

    def ids(name):
        return {r.doc_id for r in results[name].select("doc_id").collect()}

    assert ids("quality rules") == clean | {10, 11, 12}
    assert all(ids(name) == clean | {10} for name in ("n-gram join", "repeated passages", "source mixing", "packing"))
    assert results["n-gram join"].count() == len(clean) + 1
    before = {i: t for i, t, _ in rows}
    after = {r.doc_id: r for r in results["repeated passages"].collect()}
    assert {i for i in after if after[i].text != before[i]} == {21}
    assert len(after[21].text.split()) == 180 and all(r.n_chars == len(r.text) for r in after.values())
    packed = results["packing"].groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.tokens == r.end <= 1024 for r in packed)


def test_steps_accept_tables_without_rows_or_good_texts(spark):
    for rows in ([], [(1, None, None), (None, "", "web")]):
        assert all(result.count() == 0 for result in steps(spark, rows).values())
