"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it are the context
and only that reply is trainable. Turns are marked as ``<turn ROLE>TEXT</turn>``. Inside roles and
texts the characters ``\\``, ``<`` and ``>`` are written as ``\\b``, ``\\l`` and ``\\g``, so a text
can never close its turn or open another, and reading back gives the very same text.

Defined results for odd rows: a null text or role counts as empty, turns are ordered by turn
number (null first), then role and text, repeated rows are turns of their own, and rows with a null conversation
id form one conversation. What follows the last assistant turn is kept in a final example without
a trainable part. An example holds its whole context, so output grows with the square of a
conversation's length; a single conversation must fit into one row. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>"
ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    # Every backslash of an escaped text starts a code, so codes can be undone one kind at a time.
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def training_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example (from 0), formatted, loss_start and loss_length (code points in formatted).

    ``turns`` has conv_id, turn, role and text. loss_length is 0 where nothing is trainable.
    """
    empty = F.lit("")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text")))).alias("turns"))
    whole = whole.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit(">"))).alias("heads"),
        F.transform("turns", lambda t: escaped(t["text"])).alias("bodies"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
    )
    whole = whole.withColumn(
        "marked", F.transform(F.arrays_zip("heads", "bodies"), lambda t: F.concat(t["heads"], t["bodies"], F.lit(CLOSE))))
    ends = F.filter(F.sequence(F.lit(1), F.size("marked")),
                    lambda i: F.element_at("replies", i) | (i == F.size("marked")))
    one = whole.select("*", F.posexplode(ends).alias("example", "end"))
    context = F.array_join(F.slice("marked", 1, F.col("end") - 1), "")
    return (
        one.withColumn("context", context)
        .select(
            "conv_id", "example",
            F.concat("context", F.element_at("marked", F.col("end"))).alias("formatted"),
            (F.length("context") + F.length(F.element_at("heads", F.col("end")))).cast("long").alias("loss_start"),
            F.when(F.element_at("replies", F.col("end")), F.length(F.element_at("bodies", F.col("end"))))
            .otherwise(0).cast("long").alias("loss_length"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example: an array of (role, text)."""
    parts = F.split(formatted, CLOSE)
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), ">", 1)).alias("role"),
            unescaped(F.substring_index(p, ">", -1)).alias("text")))


def conversation_digest(examples: DataFrame) -> DataFrame:
    """One row per conversation with counts and hashes of what its examples hold, read back from them.

    turns_sha256 covers role, newline, text, newline of every turn; loss_sha256 the trainable
    texts in order.
    """
    masked = unescaped(F.expr("substring(formatted, CAST(loss_start + 1 AS INT), CAST(loss_length AS INT))"))
    per_conversation = (
        examples.select("conv_id", "example", "formatted", masked.alias("reply"))
        .groupBy("conv_id").agg(
            F.max_by("formatted", "example").alias("whole"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))),
                                     lambda x: x["reply"]), "").alias("loss"),
            F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
        .withColumn("turns", read_turns(F.col("whole")))
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per_conversation.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
