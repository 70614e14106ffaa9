"""Search texts, text encoders, vector coverage and the vector text codec.

Encoders are pluggable: any object with ``name``, ``dims`` and ``encode(texts, mode)``
returning one vector (or None for a failure) per text. ``embed`` runs the
encoder over Arrow batches with ``mapInPandas``; the only Python in the data
path is the encoder itself. The built-in ``HashingEncoder`` is an offline,
deterministic encoder (signed feature hashing of word tokens, Weinberger et
al., 2009): lexical rather than semantic, but it needs no model files or
network. Real models plug in the same way.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.workers import ship_with_tasks
from mercato.functions.vectors import is_usable, vector_text

ship_with_tasks()

DIMS = 32

CUSTOMER_NEW = " This customer has no purchase history."


def product_embedding_text(products: DataFrame, categories: DataFrame) -> DataFrame:
    described = F.col("product_description").isNotNull() & (F.col("product_description") != "")
    return (
        products.where(described)
        .join(categories, "category_id")
        .select("product_id", F.concat(
            F.lit("Product: "), "product_name", F.lit(". Description: "), "product_description",
            F.lit(" Category: "), "category_name", F.lit(". Price: $"),
            F.col("price").cast("string"),
        ).alias("embed_text"))
    )


def review_embedding_text(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    has_text = F.col("review_text").isNotNull() & (F.col("review_text") != "")
    return reviews.where(has_text).select("review_id", F.concat(
        F.lit("Review Text: "), "review_text", F.lit(" Rating: "),
        F.coalesce(F.col("rating"), F.lit(0)).cast("string"), F.lit("/5"),
    ).alias("embed_text"), *keep)


def customer_profile_text(customers: DataFrame, categories_per_customer: DataFrame) -> DataFrame:
    base = F.concat(F.lit("Customer "), "first_name", F.lit(" from "), "city", F.lit(", "),
                    "state", F.lit("."))
    tail = (F.when(F.col("purchase_categories").isNotNull(),
                   F.concat(F.lit(" This customer primarily buys: "), "purchase_categories", F.lit(".")))
            .otherwise(F.lit(CUSTOMER_NEW)))
    return customers.join(categories_per_customer, "customer_id", "left").select(
        "customer_id", F.concat(base, tail).alias("embed_text"))


def entity_texts(product_text: DataFrame, review_text: DataFrame, customer_text: DataFrame) -> DataFrame:
    """(entity, entity_id, embed_text) for the three kinds of entity; reviews may bring their rating."""
    rating = [c for c in review_text.columns if c == "rating"]
    return (
        product_text.select(F.lit("product").alias("entity"), F.col("product_id").alias("entity_id"), "embed_text")
        .unionByName(review_text.select(F.lit("review").alias("entity"),
                                        F.col("review_id").alias("entity_id"), "embed_text", *rating),
                     allowMissingColumns=True)
        .unionByName(customer_text.select(F.lit("customer").alias("entity"),
                                          F.col("customer_id").alias("entity_id"), "embed_text"),
                     allowMissingColumns=True)
    )


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens, L2-normalised.

    Each token adds +1 or -1 to one of ``dims`` buckets, both chosen from the
    token's MD5 digest. Query mode marks the text as a query, so queries and
    documents can be told apart by encoders that care; this one treats both
    alike. A text without tokens fails (None).
    """

    TOKEN = re.compile(r"\w+", re.UNICODE)

    name = "hashing-v1"

    def __init__(self, dims: int = DIMS):
        self.dims = dims

    def _vector(self, text: str | None) -> list[float] | None:
        if text is None:
            return None
        vec = np.zeros(self.dims)
        tokens = self.TOKEN.findall(text.lower())
        for tok in tokens:
            digest = hashlib.md5(tok.encode("utf-8")).digest()
            bucket = int.from_bytes(digest[:4], "big") % self.dims
            vec[bucket] += 1.0 if digest[4] & 1 == 0 else -1.0
        n = float(np.linalg.norm(vec))
        if n == 0.0:
            return None
        return (vec / n).astype(np.float32).tolist()

    def encode(self, texts: list[str | None], mode: str = "document") -> list[list[float] | None]:
        return [self._vector(t) for t in texts]


EMBED_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("embed_text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("error", T.StringType()),
])


def embed(texts: DataFrame, encoder=None, mode: str = "document", keep: tuple[str, ...] = ()) -> DataFrame:
    """Vectors for (entity, entity_id, embed_text) rows; failures keep a null vector and an error.

    The columns named in ``keep`` are carried along.
    """
    enc = encoder or HashingEncoder()
    dims = enc.dims

    def run(batches):
        for pdf in batches:
            try:
                vectors = enc.encode(pdf["embed_text"].tolist(), mode)
                errors = [None] * len(pdf)
            except Exception as exc:  # a failing batch fails its rows, not the job
                vectors, errors = [None] * len(pdf), [repr(exc)] * len(pdf)
            out_vec, out_err = [], []
            for v, e in zip(vectors, errors):
                ok = v is not None and len(v) == dims and bool(np.all(np.isfinite(v)))
                out_vec.append(list(map(float, v)) if ok else None)
                out_err.append(e if e else (None if ok else "encoder returned no vector"))
            yield pd.DataFrame({
                "entity": pdf["entity"], "entity_id": pdf["entity_id"],
                "embed_text": pdf["embed_text"], "embedding": out_vec, "error": out_err,
                **{column: pdf[column] for column in keep},
            })

    schema = T.StructType([*EMBED_SCHEMA, *(texts.schema[column] for column in keep)])
    return texts.select("entity", "entity_id", "embed_text", *keep).mapInPandas(run, schema)


def embed_report(embedded: DataFrame) -> DataFrame:
    """(entity, entity_id, embed_text, dims, failed) of an ``embed`` result."""
    return embedded.select(
        "entity", "entity_id", "embed_text",
        F.array_size("embedding").alias("dims"),
        F.col("embedding").isNull().alias("failed"),
    )


def missing_vectors(texts: DataFrame, vectors: DataFrame, dims: int = DIMS) -> DataFrame:
    """Texts of entities without any usable vector."""
    have = (
        vectors.where(is_usable("embedding", dims))
        .select("entity", "entity_id").distinct()
    )
    return texts.join(have, ["entity", "entity_id"], "left_anti")


def embedding_coverage(texts: DataFrame, entities: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per kind of entity: texts, entities with a stored vector (with or without a text), and vector lengths.

    ``entities`` has entity and entity_id of everything that could have a vector.
    """
    stored = vectors.where(F.col("embedding").isNotNull())
    dims = stored.groupBy("entity").agg(
        F.min(F.array_size("embedding")).alias("min_dims"),
        F.max(F.array_size("embedding")).alias("max_dims"))
    with_text = texts.groupBy("entity").agg(F.count("*").alias("rows_with_text"))
    with_vector = entities.join(stored, ["entity", "entity_id"], "left_semi").groupBy("entity").agg(
        F.count("*").alias("rows_with_vector"))
    kinds = texts.sparkSession.createDataFrame([("product",), ("review",), ("customer",)], "entity string")
    return kinds.join(with_text, "entity", "left").join(with_vector, "entity", "left").join(dims, "entity", "left").select(
        "entity", F.coalesce("rows_with_text", F.lit(0)).alias("rows_with_text"),
        F.coalesce("rows_with_vector", F.lit(0)).alias("rows_with_vector"), "min_dims", "max_dims")


def vector_text_export(vectors: DataFrame, decimals: int = 8) -> DataFrame:
    return vectors.select(
        "vector_id", F.array_size("embedding").alias("dims"),
        vector_text("embedding", decimals).alias("vector_text"))


def store_newest(held: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Rows of ``held`` with the vectors (entity_id, vector_id, embedding) that are no older than their own."""
    new = vectors.select(F.col("entity_id").alias(key), F.struct("vector_id", "embedding").alias("_new"))
    newer = F.col("_new").isNotNull() & (F.col("vector_id").isNull() | (F.col("_new.vector_id") >= F.col("vector_id")))
    return held.join(new, key, "left").withColumns({
        c: F.when(newer, F.col("_new")[c]).otherwise(F.col(c)) for c in ("vector_id", "embedding")}).drop("_new")


# Expected-result SQL (DuckDB).
VECTOR_TEXT_IO_SQL = """
SELECT vector_id, CAST(len(embedding) AS INT) AS dims,
  CASE WHEN embedding IS NULL THEN NULL
       ELSE '[' || array_to_string(list_transform(embedding, lambda x: printf('%.8f', CAST(x AS DOUBLE))), ',') || ']'
  END AS vector_text
FROM search_vectors"""

PRODUCT_EMBEDDING_TEXT_SQL_BODY = """(SELECT p.product_id, 'Product: ' || p.product_name || '. Description: '
    || p.product_description || ' Category: ' || c.category_name || '. Price: $' || CAST(p.price AS VARCHAR)
    AS embed_text
  FROM products p JOIN categories c USING (category_id)
  WHERE p.product_description IS NOT NULL AND p.product_description <> '')"""

REVIEW_EMBEDDING_TEXT_SQL_BODY = """(SELECT review_id, 'Review Text: ' || review_text || ' Rating: '
    || CAST(coalesce(rating, 0) AS VARCHAR) || '/5' AS embed_text
  FROM reviews WHERE review_text IS NOT NULL AND review_text <> '')"""
