"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, root) and returns a DataFrame that is written as
Parquet and read again as the next step's documents. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import jobs, mixing, ngram_join, passages, quality_rules
from mercato.llm.shared import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    judged = quality_rules.apply_rules(rows, key="row")
    # A filter would be pushed below the projections and repeat their work for each measure it needs.
    chosen = F.when(F.col("kept"), F.array("row"))
    return judged.select(F.explode(chosen).alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones.

    Rows that repeat both id and text count as one document.
    """
    joined = ngram_join.similar_texts(docs)
    kept = joined.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    same = F.xxhash64("text")
    return (
        docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .withColumn("_text", same).dropDuplicates(["doc_id", "_text"]).drop("_text"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds too; texts left empty go."""
    rest = passages.without_passages(docs, passages.repeated_passages(docs))
    return rest.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document once, and those of small sources again until the sources have their target weights."""
    return mixing.mix_sources(docs, mixing.word_count()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of 1024 tokens."""
    return jobs.packed(docs).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram join", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the documents table in ``root``."""
    docs = jobs.table(spark, root, "documents")
    for number, (_, step) in enumerate(STAGES):
        docs = written(step(spark, docs, root), f"step{number}")
    return docs
