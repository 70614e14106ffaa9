"""Phrase search, recommendations for heavy buyers, and the import of vector texts."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from mercato.config import store_for
from mercato.functions.ratings import INTENT_RULES
from mercato.operators import embedding, phrases
from mercato.operators.embedding import vector_text_export
from mercato.plans import search as jobs
from mercato.plans.inputs import Inputs
from mercato.sources.store import Store
from tests.conftest import rows_of


def test_phrases_find_products_named_by_their_words(spark, medium):
    i = Inputs(spark, medium)
    answers = jobs.answer_search_phrases(spark, medium).collect()
    asked = {r.search_text.lower().strip(" \t\r\n") for r in i.raw("customer_activity").where("action = 'search'").collect()
             if r.search_text is not None} - {""}
    names = {r.product_id: set(re.findall(r"\w+", r.product_name.lower())) for r in i.core("products").collect()}
    candidates = [r.product_id for r in jobs.product_embedding_text(spark, medium).collect()]
    ratings = {r.review_id: r.rating for r in i.core("reviews").collect()}
    by_search: dict[str, dict[str, list]] = {}
    for r in answers:
        by_search.setdefault(r.search_text, {}).setdefault(r.entity, []).append(r)
    full, found, usual = 0, [], []
    for phrase in asked:
        kinds = by_search.get(phrase, {})
        full += all(len(kinds.get(kind, ())) == 5 for kind in ("product", "review", "customer"))
        for rows in kinds.values():
            rows.sort(key=lambda r: r["rank"])
            assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len({r.entity_id for r in rows}) == len(rows)
            assert all(a.similarity >= b.similarity for a, b in zip(rows, rows[1:]))
        allowed = next((r for words, r in INTENT_RULES if any(w in phrase for w in words)), None)
        assert not allowed or all(ratings[r.entity_id] in allowed for r in kinds.get("review", ()))
        words = set(phrase.split())
        hits = kinds.get("product", [])
        found.append(np.mean([bool(words & names[r.entity_id]) for r in hits]) if hits else 0)
        usual.append(np.mean([bool(words & names[p]) for p in candidates]))
    assert full >= 0.95 * len(asked)
    assert np.mean(found) >= 2 * np.mean(usual)


def test_importing_vectors_twice_changes_nothing_and_lists_failures(spark, data_dir):
    root = f"{data_dir}/odd"
    i = Inputs(spark, root)
    vectors = i.raw("search_vectors")
    texts = vectors.select("vector_id", "entity", "entity_id").join(vector_text_export(vectors), "vector_id")
    first = rows_of(jobs.import_vectors(spark, root, texts))
    assert rows_of(jobs.import_vectors(spark, root, texts)) == first
    newest, failed = {}, set()
    for r in sorted(i.raw("search_vectors").collect(), key=lambda r: r.vector_id):
        if r.embedding is None or len(r.embedding) != 32:
            failed.add(r.vector_id)
        else:
            newest[r.entity, r.entity_id] = (r.vector_id, r.embedding)
    known = {(e, r[0]) for e, t in jobs.ENTITIES.items() for r in i.core(t).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in first}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in newest.items() if k in known}
    assert all(np.allclose(v, newest[k][1], atol=1e-7) for k, (_, v) in got.items())
    listed = Store(spark, store_for(spark, root)).read("failed_vector_texts", "texts")
    assert {r.vector_id for r in listed.collect()} == failed


def test_ratings_stay_with_embedded_reviews(spark):
    """Made-up reviews: their vectors meet the phrases without being joined to a table of ratings first."""
    texts = spark.createDataFrame(
        [("review", i, f"sturdy lamp {i}", 1 + i % 5) for i in range(20)],
        "entity string, entity_id long, embed_text string, rating int")
    embedded = embedding.embed(texts, keep=("rating",)).checkpoint()
    asked = embedding.embed(spark.createDataFrame(
        [("query", 1, "excellent lamp")], "entity string, entity_id long, embed_text string"), mode="query").select(
        F.col("entity_id").alias("query_id"), F.col("embed_text").alias("search_text"), "embedding")
    found = phrases.nearest_texts(asked, embedded).collect()
    assert len(found) == 5
    assert {1 + r["entity_id"] % 5 for r in found} <= {4, 5}
