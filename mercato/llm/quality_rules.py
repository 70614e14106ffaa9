"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

``text_measures`` adds the counts and shares that rules speak about, ``apply_rules`` turns a
threshold table into the verdict. Everything is Spark SQL expressions, row by row: no shuffle,
no Python on the executors, and a very long or often repeated text costs only its own length.

Defined results for odd rows: a null or blank text has no words, so all its measures are 0 and
it fails the length rule; repeated rows are judged alike; an empty table gives an empty table;
input columns other than the key and the text are not carried along.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Very common short words of the languages the rules are meant for.
STOP_WORDS = (
    "the of and to in a is that it for on was with as be by at are this from or an "
    "le la les de des du et en un une est que qui dans pour par sur au avec "
    "der die das und zu den von mit ist im ein eine für auf sich als nicht "
    "el los las del y que por con para se una su no al"
).split()
STOP_WORDS = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})


class Rule(NamedTuple):
    """Keep a text when ``low <= measure <= high``; None leaves that side open."""

    measure: str
    low: float | None
    high: float | None


#: Shares are per word, dup_line_share per line that holds a word.
DEFAULT_RULES = (
    Rule("n_words", 20, None),
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbol_share", None, 0.5),
    Rule("stop_word_share", 0.03, None),
    Rule("dup_line_share", None, 0.6),
    Rule("repeat_word_share", None, 0.3),
)


def _joined(hashes: str, apart: int) -> Column:
    """Each hash joined with the one ``apart`` places on: twice the words per hash."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(F.col(hashes), i + apart)))


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and shares of them.

    n_dup_lines counts lines holding a word that equal an earlier line; n_repeat_words counts
    the words inside windows of eight words that occur at least twice in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("_t", "\n"), lambda x: F.ltrim(x, F.lit(BLANKS)) != "")
    step = (
        docs.select(F.col(key), body.alias("_t"))
        .select(
            key, "_t",
            F.array_remove(F.split("_t", r"[\x20\x09-\x0D]+"), "").alias("_w"),
            lines.alias("_l"),
            F.length(F.regexp_replace("_t", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        )
        .select(
            key, "n_symbols",
            F.size("_w").cast("long").alias("n_words"),
            F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
            F.size("_l").alias("_lines"),
            (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("_w", lambda w: w.isin(STOP_WORDS))).alias("_stops"),
            F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"),
        )
    )
    # Hashes of all windows of eight words, in order: 1, 2, 4, then 8 words to a hash.
    for apart in (1, 2, 4):
        step = step.withColumn("_h", _joined("_h", apart))
    step = step.withColumn("_g", F.slice("_h", 1, F.greatest(F.col("n_words") - 7, F.lit(0)).cast("int"))).drop("_h")
    # Only texts that repeat a window pay for sorting their windows by hash.
    ranked = F.when(
        F.size(F.array_distinct("_g")) < F.size("_g"),
        F.sort_array(F.transform("_g", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    step = step.withColumn("_r", ranked)
    r = F.col("_r")
    twice = F.filter(
        F.transform(r, lambda x, k: F.when(
            (x["h"] == F.get(r, k + 1)["h"]) | (x["h"] == F.get(r, k - 1)["h"]), x["i"])),
        lambda i: i.isNotNull())
    step = step.withColumn("_p", F.sort_array(twice))
    p = F.col("_p")
    covered = F.aggregate(
        F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return step.withColumn("n_repeat_words", covered).select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / per_word).alias("mean_word_chars"),
        (F.col("n_symbols") / per_word).alias("symbol_share"),
        (F.col("_stops") / per_word).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / per_word).alias("repeat_word_share"),
    )


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measures, ``base_failed``, ``kept`` and ``broken``, the names of the measures out of bounds.

    ``base_failed`` marks texts under 20 words or with over 30 percent of their words in repeated
    windows; those are never kept, whatever the table says.
    """
    breaks = []
    for rule in rules:
        value, bad = F.col(rule.measure), F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        breaks.append(F.when(bad, F.lit(rule.measure)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        text_measures(docs, key, text)
        .withColumns({"base_failed": failed, "broken": F.array_compact(F.array(*breaks))})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
    )
