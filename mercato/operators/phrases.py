"""Search by text alone: an encoder fitted to the shop's own texts, and the answers it gives.

The encoder gives every word a fixed random direction and adds up the directions of a text's words. How much
a word counts depends on how few texts hold it, which Spark counts over the whole corpus. So words of
templates and everyday words hardly matter, and a search finds texts that share its telling words.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ratings import rating_intent
from mercato.functions.text import blank_to_null, trim_text
from mercato.operators import search

#: Words share a count with others of the same hash; so the counts have a fixed size, however large the corpus.
BUCKETS = 1 << 16
WORD = r"\w+"
#: Places of a vector that a word adds to.
PLACES = 8


class CorpusEncoder:
    """Texts as unit vectors, with ``weights`` from ``fit_weights``. Texts without a word fail (None)."""

    name = "corpus-words-v1"

    def __init__(self, weights: np.ndarray, dims: int = 128):
        self.weights = weights
        self.dims = dims

    def _direction(self, word: str) -> np.ndarray:
        data = np.frombuffer(hashlib.blake2b(word.encode(), digest_size=4 * PLACES).digest(), np.uint32)
        out = np.zeros(self.dims, np.float32)
        np.add.at(out, (data >> 1) % self.dims, np.where(data & 1, 1.0, -1.0))
        return out * self.weights[zlib.crc32(word.encode()) % BUCKETS]

    def encode(self, texts: list[str | None], mode: str = "document") -> list[np.ndarray | None]:
        """One vector for each text. Words repeated in a document count less each time; in a query they don't."""
        known: dict[str, np.ndarray] = {}
        out: list[np.ndarray | None] = []
        for text in texts:
            total = np.zeros(self.dims)
            for word, times in Counter(re.findall(WORD, (text or "").lower())).items():
                if word not in known:
                    known[word] = self._direction(word)
                total += known[word] * (times if mode == "query" else 1 + math.log(times))
            length = np.linalg.norm(total)
            out.append(total / length if length else None)
        return out


def fit_weights(texts: DataFrame) -> np.ndarray:
    """How much the words of each hash count: the logarithm of texts for every text that holds one."""
    words = F.regexp_extract_all(F.lower("embed_text"), F.lit(f"(?U){WORD}"), F.lit(0))
    places = F.array_distinct(F.transform(words, lambda w: F.crc32(w.cast("binary")) % BUCKETS))
    counts = np.zeros(BUCKETS)
    for place, n in texts.select(F.explode(places).alias("place")).groupBy("place").count().collect():
        counts[place] = n
    return np.log((1 + texts.count()) / (1 + counts)).astype(np.float32)


def search_phrases(activity: DataFrame) -> DataFrame:
    """search_text: every phrase typed into the search once, in lower case and without blanks around it."""
    phrase = blank_to_null(trim_text(F.lower("search_text")))
    return activity.where("action = 'search'").select(phrase.alias("search_text")).where("search_text IS NOT NULL").distinct()


def nearest_texts(phrases: DataFrame, embedded: DataFrame, ratings: DataFrame | None = None, k: int = 5) -> DataFrame:
    """search_text, entity, rank, entity_id and similarity of each phrase's ``k`` nearest texts of every kind.

    ``phrases`` has query_id, search_text and embedding; ``embedded`` has entity, entity_id and embedding. Reviews
    must have a rating, in ``ratings`` (entity_id, rating), that the phrase's words allow. Without ``ratings``,
    ``embedded`` has the rating itself, so no vector has to travel to it.
    """
    bits = F.aggregate(rating_intent("search_text"), F.lit(0), lambda total, r: total + F.pow(F.lit(2), r).cast("int"))
    queries = phrases.select("query_id", F.col("embedding").alias("vec"),
                             F.coalesce(bits, F.lit(search.ANY_TAG)).alias("allowed"))
    found = None
    for entity in ("product", "review", "customer"):
        points = embedded.where(F.col("entity") == entity).withColumnsRenamed({"entity_id": "id", "embedding": "vec"})
        if entity == "review" and ratings is None:
            points = points.withColumn("tag", F.coalesce("rating", F.lit(0)))
        elif entity == "review":
            points = points.join(ratings.select(F.col("entity_id").alias("id"), F.coalesce("rating", F.lit(0)).alias("tag")), "id")
        else:
            points = points.withColumn("tag", F.lit(0))
        asked = queries if entity == "review" else queries.drop("allowed")
        hits = search.nearest(asked, points.select("id", "tag", "vec"), k).select("query_id", F.lit(entity).alias("entity"), "rank",
                                                    F.col("id").alias("entity_id"), "similarity")
        found = hits if found is None else found.unionByName(hits)
    return found.join(phrases.select("query_id", "search_text"), "query_id").select(
        "search_text", "entity", "rank", "entity_id", "similarity")
