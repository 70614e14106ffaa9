"""The corpus operations over the tables of a data folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    infilling, language_id, mixing, near_search, ngram_join, packing, passages, quality_rules, sharding, top_search,
    url_reputation, whitening,
)
from mercato.llm.shared import written
from mercato.llm.url_reputation import UrlRule

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2

URL_RULES = (
    UrlRule("block", "net/"),
    UrlRule("allow", "example.net/en/"),
    UrlRule("block", "example.com/de/"),
    UrlRule("allow", "org/fr/"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of shingles and the smallest document it is linked with, directly or not."""
    return ngram_join.similar_texts(table(spark, root, "documents"))


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document as often as the mixture of sources uses it, with its pass and its position."""
    docs = table(spark, root, "documents").select("doc_id", "source", mixing.word_count().alias("n_words"))
    return mixing.mix_sources(docs, F.col("n_words"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that a document with a smaller id holds too."""
    return passages.repeated_passages(table(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document under the default rules."""
    return quality_rules.apply_rules(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "broken")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Documents whose CRC-32 of the id leaves 1 by 3 are never learned from, so results on them
    measure accuracy on unseen texts.
    """
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard out of 16, its slot there, and its shard once there are 17."""
    body = F.coalesce("text", F.lit(""))
    sized = table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.place(sized, "doc_id", sharding.even_tree(16))
    placed = sharding.place(placed, "doc_id", sharding.with_new_shard(sharding.even_tree(16), 16), "grown_shard")
    return sharding.number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs``, packed into sequences of 1024 tokens.

    The tokenizer file is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenized_pieces(docs, tokenizer, END_OF_TEXT, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of the tokenised documents with its place in a sequence of 1024 tokens."""
    return packed(table(spark, root, "documents")).select(
        F.col("key").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "sequence_id", "offset")


def find_top_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return top_search.top_matches(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url: a fixed rule's, else its host's reputation.

    A page counts as bad when the text it shows breaks the quality rules; one without html has no label.
    """
    rows = table(spark, root, "pages").select(
        F.struct("page_id", "url", F.col("html").isNotNull().alias("labelled")).alias("page"),
        url_reputation.visible_text(F.col("html")).alias("text"))
    labelled = quality_rules.apply_rules(rows, key="page").select(
        "page.page_id", "page.url", F.when(F.col("page.labelled"), ~F.col("kept")).alias("bad"))
    # Written, as a filter on the label would be pushed into the measures and repeat their work.
    return url_reputation.judge_urls(written(labelled, "page-labels"), URL_RULES, F.col("bad"))


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and cuts as a fill-in-the-middle example, with digests of the example and of the text restored from it."""
    return infilling.infilling_texts(table(spark, root, "documents"), keep_texts=False).drop("output")


def find_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors nearest by cosine for every fiftieth vector."""
    return near_search.nearest(near_search.build_index(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0))


def whiten_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight whitened components of most variance of every vector, one row for each."""
    rows = table(spark, root, "embeddings").select("vec_id", whitening.quantized(F.col("embedding")).alias("x"))
    return whitening.whiten(rows, "vec_id", "x").select(
        "vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"),
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
