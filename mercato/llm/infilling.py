"""Fill-in-the-middle training texts by secondary sort.

A text is cut at two places, and its middle moves to the end, behind markers, so that a left-to-right
model learns to fill gaps. No task puts a whole result together: each text is dealt out as pieces of
bounded length, keyed by document and place in the output. One shuffle brings a document's pieces to
one task in output order, where they stream into a digest. Sorting the same partitions again, by place
in the source, streams the text restored from that output into a second digest.

Forms: ``psm`` has prefix, suffix, middle; ``spm`` has suffix, prefix, middle; ``plain`` is the text as it was.

Defined results for odd rows: a null text counts as empty; empty texts and texts that hold a marker stay
plain; a null id draws its cuts like an empty id; rows that repeat an id are told apart by their texts,
and rows that repeat both give a result each, from pieces read once; an empty table gives no rows. Only the id is carried over from the input's columns,
so none can clash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.workers import ship_with_tasks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Place of each marker's section in the source text.
SECTION = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
SUMMARY = 3
#: Code points in a piece, and bytes in a batch handed back to Spark.
PIECE_UNITS = 4096
BATCH_BYTES = 4 << 20


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        # A few thousand rows at a time become Python objects.
        for start in range(0, batch.num_rows, 1024):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, 1024).columns))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if size > BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def _task(step: Callable[[Iterator[tuple]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]):
    """A task function that applies ``step`` to rows; the first column of its input keeps its type."""
    def run(batches):
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("key", first.schema.field(0).type), *fields])

        def everything():
            yield first
            yield from batches

        yield from _in_batches(step(_rows(everything())), schema)
    return run


def _cut(infill_percent: int, suffix_first_percent: int):
    """(key, text_hash, draw, text) to (key, text_hash, form, place, units, piece) in output order."""
    def step(rows):
        for key, text_hash, draw, text in rows:
            one, two, chance, order = (int(draw[i:i + 8], 16) for i in (0, 8, 16, 24))
            n = len(text)
            if not n or chance % 100 >= infill_percent or any(m in text for m in SECTION):
                form, parts = "plain", [("", 0, n)]
            else:
                a, b = sorted((one % (n + 1), two % (n + 1)))
                prefix, suffix = (PREFIX, 0, a), (SUFFIX, b, n)
                form = "spm" if order % 100 < suffix_first_percent else "psm"
                parts = [*((suffix, prefix) if form == "spm" else (prefix, suffix)), (MIDDLE, a, b)]
            place = 0
            for marker, start, end in parts:
                # A marker is a piece of no units; an empty text is one empty piece.
                if marker or not n:
                    yield key, text_hash, form, place, 0, marker.encode()
                    place += 1
                for at in range(start, end, PIECE_UNITS):
                    stop = min(at + PIECE_UNITS, end)
                    yield key, text_hash, form, place, stop - at, text[at:stop].encode()
                    place += 1
    return step


def _write_out(keep_texts: bool):
    """Pieces in output order into a digest each document; out come the pieces with their source
    section, and a summary row that sorts behind them."""
    def step(rows):
        now = None
        for key, text_hash, form, place, units, piece in rows:
            if (key, text_hash) != now:
                if now is not None:
                    yield *now, SUMMARY, copies, last_form, lengths, b"".join(kept), digest.hexdigest()
                now, last_form, copies, last = (key, text_hash), form, 0, -1
                digest, lengths, kept, section = hashlib.sha256(), [0, 0, 0], [], 0
            if place == 0:
                copies += 1
            if place == last:
                continue
            last = place
            digest.update(piece)
            if keep_texts:
                kept.append(piece)
            if form != "plain" and not units:
                section = SECTION[piece.decode()]
                continue
            lengths[section] += units
            yield key, text_hash, section, place, form, None, piece, None
        if now is not None:
            yield *now, SUMMARY, copies, last_form, lengths, b"".join(kept), digest.hexdigest()
    return step


def _restore(rows):
    """Pieces in source order into a digest each document, reported with its summary."""
    digest = hashlib.sha256()
    for key, _, section, place, form, lengths, piece, output_digest in rows:
        if section != SUMMARY:
            digest.update(piece)
            continue
        prefix, middle = lengths[:2] if form != "plain" else (None, None)
        for _ in range(place):
            yield key, sum(lengths), form, prefix, middle, piece.decode(), output_digest, digest.hexdigest()
        digest = hashlib.sha256()


def infilling_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: str = "1",
                    infill_percent: int = 90, suffix_first_percent: int = 20, keep_texts: bool = True) -> DataFrame:
    """Every document as a fill-in-the-middle example.

    Columns: ``key``; n, its code points; form; prefix_chars and middle_chars (null if plain); output, the
    training text (empty if not ``keep_texts``: then no task ever holds a whole output); output_sha256;
    restored_sha256, of the text put together again from the output. Cuts and form are drawn from SHA-256
    of ``seed``, a colon and the key.
    """
    ship_with_tasks()
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(body).alias("text_hash"), drawn.alias("draw"), body.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    pieces = rows.mapInArrow(
        _task(_cut(infill_percent, suffix_first_percent), [
            ("text_hash", pa.int64()), ("form", pa.string()), ("place", pa.int64()), ("units", pa.int64()),
            ("piece", pa.binary())]),
        f"key {kind}, text_hash bigint, form string, place bigint, units bigint, piece binary")
    output_order = pieces.repartition("key", "text_hash").sortWithinPartitions("key", "text_hash", "place")
    written = output_order.mapInArrow(
        _task(_write_out(keep_texts), [
            ("text_hash", pa.int64()), ("section", pa.int64()), ("place", pa.int64()), ("form", pa.string()),
            ("lengths", pa.list_(pa.int64())), ("piece", pa.binary()), ("digest", pa.string())]),
        f"key {kind}, text_hash bigint, section bigint, place bigint, form string, lengths array<bigint>, "
        "piece binary, digest string")
    # A document's pieces already share a partition, so this sort needs no shuffle.
    source_order = written.sortWithinPartitions("key", "text_hash", "section", "place")
    restored = source_order.mapInArrow(
        _task(_restore, [
            ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
            ("output", pa.string()), ("output_sha256", pa.string()), ("restored_sha256", pa.string())]),
        f"key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, "
        "output_sha256 string, restored_sha256 string")
    return restored.withColumnRenamed("key", key)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of ``infilling_texts`` was made from."""
    parts = F.split(output, "|".join(SECTION), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output))
