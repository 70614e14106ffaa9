"""Jobs for search texts, embeddings and vector search."""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.config import store_for
from mercato.functions.ratings import rating_intent as intent
from mercato.functions.vectors import parse_vector_text
from mercato.operators import embedding, engagement, phrases, reports, search
from mercato.operators.cleaning import SPECS
from mercato.plans.inputs import Inputs
from mercato.sources.keyed import Change, KeyedTables
from mercato.sources.store import Store

#: Kind of entity with vectors -> its table.
ENTITIES = {"product": "products", "review": "reviews", "customer": "customers"}


def _categories_per_customer(i: Inputs) -> DataFrame:
    return reports.customer_categories(i.core("orders"), i.core("order_items"), i.core("products"),
                                       i.core("categories"))


def _texts(i: Inputs, keep: tuple[str, ...] = ()) -> DataFrame:
    return embedding.entity_texts(
        embedding.product_embedding_text(i.core("products"), i.core("categories")),
        embedding.review_embedding_text(i.core("reviews"), keep),
        embedding.customer_profile_text(i.core("customers"), _categories_per_customer(i)),
    )


def product_embedding_text(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return embedding.product_embedding_text(i.core("products"), i.core("categories"))


def review_embedding_text(spark: SparkSession, root: str) -> DataFrame:
    return embedding.review_embedding_text(Inputs(spark, root).core("reviews"))


def customer_profile_text(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return embedding.customer_profile_text(i.core("customers"), _categories_per_customer(i))


def embed_text(spark: SparkSession, root: str, encoder=None, mode: str = "document") -> DataFrame:
    """Every product, review and customer text encoded, failures listed with their error."""
    embedded = embedding.embed(_texts(Inputs(spark, root)), encoder, mode)
    return embedded.select("entity", "entity_id", F.array_size("embedding").alias("dims"),
                           F.col("embedding").isNull().alias("failed"), "error", "embedding")


def build_search_vectors(spark: SparkSession, root: str, encoder=None) -> DataFrame:
    """Embed entities that have a text but no usable vector, and store the new vectors.

    Vectors written by earlier runs count as stored, so a rerun after full
    success embeds nothing. Each run's vectors go to their own folder of the
    ``new_vectors`` log.
    """
    i = Inputs(spark, root)
    store = Store(spark, store_for(spark, root))
    stored = i.raw("search_vectors").select("entity", "entity_id", "embedding")
    if store.has_log("new_vectors"):
        stored = stored.unionByName(store.read_log("new_vectors").select("entity", "entity_id", "embedding"))
    encoder = encoder or embedding.HashingEncoder()
    todo = embedding.missing_vectors(_texts(i), stored)
    embedded = embedding.embed(todo, encoder, "document")
    run = str(time.time_ns())
    staged = f"{store.path}/staging/new_vectors/run={run}"
    embedded.write.mode("overwrite").parquet(staged)
    result = spark.read.parquet(staged)
    store.append("new_vectors", run, result.where(F.col("embedding").isNotNull())
                 .select("entity", "entity_id", F.lit(encoder.name).alias("model_version"), "embedding"))
    return embedding.embed_report(result)


def vector_text_io(spark: SparkSession, root: str) -> DataFrame:
    return embedding.vector_text_export(Inputs(spark, root).raw("search_vectors"))


def embedding_coverage(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    entities = None
    for entity, table in ENTITIES.items():
        part = i.core(table).select(F.lit(entity).alias("entity"), F.col(SPECS[table].key).alias("entity_id"))
        entities = part if entities is None else entities.unionByName(part)
    return embedding.embedding_coverage(_texts(i), entities, i.raw("search_vectors"))


def import_vectors(spark: SparkSession, root: str, texts: DataFrame) -> DataFrame:
    """Load vector texts into the vector columns of the products, reviews and customers, by key.

    ``texts`` has vector_id, entity, entity_id and vector_text. Texts that are no list of 32 finite numbers go to the list of failures and change nothing.
    """
    i = Inputs(spark, root)
    store = Store(spark, store_for(spark, root))
    parsed = texts.withColumn("embedding", parse_vector_text("vector_text", embedding.DIMS))
    store.publish("failed_vector_texts", {"texts": parsed.where("embedding IS NULL").drop("embedding")})

    targets = KeyedTables(store, "vector_columns", {table: SPECS[table].key for table in ENTITIES.values()})
    if not targets.exists():
        targets.replace({table: i.core(table).withColumns({
            "vector_id": F.lit(None).cast("bigint"), "embedding": F.lit(None).cast("array<float>")})
            for table in ENTITIES.values()})
    newest = parsed.where("embedding IS NOT NULL").groupBy("entity", "entity_id").agg(
        F.max_by(F.struct("vector_id", "embedding"), "vector_id").alias("v")).select("entity", "entity_id", "v.*")
    targets.update({
        table: Change(newest.where(F.col("entity") == entity), "entity_id", partial(embedding.store_newest, key=SPECS[table].key))
        for entity, table in ENTITIES.items()})
    stored = None
    for entity, table in ENTITIES.items():
        part = targets.read(table).where("embedding IS NOT NULL").select(
            F.lit(entity).alias("entity"), F.col(SPECS[table].key).alias("entity_id"), "vector_id", "embedding")
        stored = part if stored is None else stored.unionByName(part)
    return stored


def answer_search_phrases(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The nearest products, reviews and customers for every phrase typed into the search, from texts alone.

    The encoder is fitted to the candidates' texts. Texts and phrases that it fails on are stored beside the answers.
    """
    i = Inputs(spark, root)
    texts = _texts(i, keep=("rating",)).fillna(0, "rating").checkpoint()
    encoder = phrases.CorpusEncoder(phrases.fit_weights(texts))
    documents = embedding.embed(texts, encoder, "document", keep=("rating",)).checkpoint()
    asked = phrases.search_phrases(i.raw("customer_activity")).select(
        F.lit("query").alias("entity"), F.monotonically_increasing_id().alias("entity_id"), F.col("search_text").alias("embed_text"))
    asked = embedding.embed(asked.checkpoint(), encoder, "query").checkpoint()
    answers = phrases.nearest_texts(
        asked.where("embedding IS NOT NULL").select(
            F.col("entity_id").alias("query_id"), F.col("embed_text").alias("search_text"), "embedding"),
        documents.where("embedding IS NOT NULL"), k=k)
    failed = documents.drop("rating").unionByName(asked).where("embedding IS NULL").drop("embedding")
    return Store(spark, store_for(spark, root)).publish("phrase_answers", {"answers": answers, "failed": failed}).read("answers")


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Five products for every buying customer, near to what they bought and new to them."""
    i = Inputs(spark, root)
    orders = i.core("orders").join(i.core("customers"), "customer_id", "left_semi").select("order_id", "customer_id")
    bought = i.core("order_items").select("order_id", "product_id").join(orders, "order_id").select(
        "customer_id", "product_id").distinct().join(i.core("products"), "product_id", "left_semi")
    return search.recommend_products(i.core("products"), i.raw("search_vectors"), bought.checkpoint())


def rating_intent(spark: SparkSession, root: str) -> DataFrame:
    activity = Inputs(spark, root).raw("customer_activity")
    return (
        activity.where((F.col("action") == "search") & F.col("search_text").isNotNull())
        .select("search_text").distinct()
        .select("search_text", intent("search_text").alias("ratings"))
    )


def search_products(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return search.search_products(i.core("products"), i.raw("search_vectors"), i.raw("customer_activity"))


def search_reviews_hybrid(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return search.search_reviews_hybrid(i.core("reviews"), i.raw("search_vectors"),
                                        i.raw("customer_activity"))


def search_lookalike_customers(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return search.search_lookalike_customers(
        i.core("customers"), _categories_per_customer(i), i.raw("search_vectors"),
        i.raw("customer_activity"))


def lookalike_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Lookalike hits with each customer's five latest purchases and mean given rating."""
    i = Inputs(spark, root)
    hits = search.search_lookalike_customers(
        i.core("customers"), _categories_per_customer(i), i.raw("search_vectors"),
        i.raw("customer_activity")).select("query_id", "rank", "customer_id").checkpoint()
    # Read twice: only purchases of customers that were found are looked up.
    found = i.core("customers").join(hits, "customer_id", "left_semi")
    recent = reports.customer_recent_purchases(
        found, i.core("orders"), i.core("order_items"), i.core("products"))
    purchases = recent.groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_name"))),
                    lambda x: x["product_name"]).alias("recent_purchases"))
    ratings = reports.customer_avg_rating(i.core("reviews"))
    return (
        hits.join(purchases, "customer_id", "left")
        .join(ratings, "customer_id", "left")
        .select("query_id", "rank", "customer_id",
                F.coalesce("recent_purchases", F.array().cast("array<string>")).alias("recent_purchases"),
                "avg_rating")
    )


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return search.similar_products(i.core("products"), i.raw("search_vectors"))


def build_vector_cells(spark: SparkSession, root: str, cells: int = 64) -> DataFrame:
    """Product vectors grouped into k-means cells, written grouped by cell."""
    i = Inputs(spark, root)
    store = Store(spark, store_for(spark, root))
    assigned = search.vector_cells(i.core("products"), i.raw("search_vectors"), cells)
    store.publish("vector_cells", {"cells": assigned}, partition_by={"cells": ["cell"]})
    return store.read("vector_cells", "cells").select("product_id", "cell", "centroid")


def indexed_search(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return search.indexed_search(i.core("products"), i.raw("search_vectors"), i.raw("customer_activity"))


def evaluate_search(spark: SparkSession, root: str) -> DataFrame:
    """How well product searches met what customers turned to next; the means are stored beside it."""
    i = Inputs(spark, root)
    vectors, activity = i.raw("search_vectors"), i.raw("customer_activity")
    judged = engagement.evaluate_search(
        activity, search.search_queries(activity, vectors),
        search.search_products(i.core("products"), vectors, activity)).checkpoint()
    store = Store(spark, store_for(spark, root))
    store.publish("search_quality", {"judged": judged, "means": engagement.mean_measures(judged)})
    return store.read("search_quality", "judged")
