"""Input tables of one root folder, raw and cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators.cleaning import SPECS, clean_feed
from mercato.schemas import FEED_NAMES
from mercato.sources.feeds import read_feed, read_table


# Tables whose rows keep their arrival position: the feeds and the activity stream.
POSITIONED = [*FEED_NAMES, "customer_activity"]


class Inputs:
    """Lazily built DataFrames over the tables under ``root``.

    ``raw(name)`` is an input table as stored (feeds carry their load position);
    ``core(name)`` is the cleaned core table of a feed. Nothing is computed until
    a job runs an action.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        key = "raw:" + name
        if key not in self._cache:
            if name in POSITIONED:
                self._cache[key] = read_feed(self.spark, self.root, name)
            else:
                self._cache[key] = read_table(self.spark, self.root, name)
        return self._cache[key]

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in FEED_NAMES}

    def core(self, table: str) -> DataFrame:
        key = "core:" + table
        if key not in self._cache:
            spec = SPECS[table]
            self._cache[key] = clean_feed(self.raw(spec.feed), spec)
        return self._cache[key]

    def cores(self) -> dict[str, DataFrame]:
        return {t: self.core(t) for t in SPECS}
