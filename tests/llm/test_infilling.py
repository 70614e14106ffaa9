"""Fill-in-the-middle examples against a plain Python version, and their exact restoration."""

import hashlib

from pyspark.sql import functions as F

from mercato.llm.infilling import PIECE_UNITS, infilling_texts, original_text

COLUMNS = "doc_id bigint, text string, form string, n string"


def expected(doc_id, text):
    """(n, form, prefix, middle, output) by the rules, on the whole text at once."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


# Made-up texts: other scripts, an emoji, line breaks, markers whole and in part, and several pieces long.
TEXTS = ["a short text", "", None, "ünï😀cödé\r\n\n", "has <M> inside", "<P", "<<S", "x", "0123456789" * PIECE_UNITS, " "]


def test_examples_equal_the_plain_version_and_restore_exactly(spark):
    # A second form and n column clash with names in the result.
    rows = [(i, TEXTS[i % len(TEXTS)], "other", "n") for i in range(120)]
    rows += [(None, "no id", "", ""), (None, None, "", ""), (7, "same id, other text", "", "")]
    rows += [(500, "a repeated row", "", "")] * 3
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    result = infilling_texts(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = []
    for doc_id, text, _, _ in rows:
        n, form, prefix, middle, output = expected(doc_id, text)
        want.append((doc_id, n, form, prefix, middle, output, sha(output), sha(text or ""), text or ""))
    assert sorted(map(tuple, result), key=repr) == sorted(want, key=repr)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}


def test_texts_can_be_left_out_and_tables_empty(spark):
    docs = spark.createDataFrame([(1, "some text", "", "")], COLUMNS)
    row, = infilling_texts(docs, keep_texts=False, infill_percent=100).collect()
    assert row["output"] == "" and row["output_sha256"] != row["restored_sha256"]
    assert infilling_texts(docs.limit(0)).count() == 0
