"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

``tokenized_pieces`` turns documents into token ids and cuts only those that are longer than a
sequence. Packing depends on piece lengths alone, so the plan is made from one global histogram of
lengths (as many numbers as a sequence has tokens, whatever the corpus size): the longest piece left
opens a bin, a subset-sum program over a bitset of reachable fillings finds the fullest feasible
combination of the other lengths, and that combination is removed as often as supplies last.
Pieces then find their place in the plan by their rank among pieces of equal length.

Defined results for odd rows: a null or empty text is one piece holding only the end token;
repeated rows are packed each; an empty table gives no pieces; only the key is carried along.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.shared import written
from mercato.workers import ship_with_tasks

_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Blanks and the word after them. No token holds a word's end and a blank, so a stretch has the same
#: ids alone as in its text.
STRETCH = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 150_000


def _vocabulary(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of a byte-level vocabulary by the bytes they stand for, and those of its added tokens by their text.

    Its file writes printable bytes as themselves and the others, in order, as characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    tokenizer = json.loads(tokenizer_json)
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in added}
    return ranks, added


class Encoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes, remembering those of common stretches.

    Takes a byte-level vocabulary whose ids follow the order of its merges. An added token written in a
    text, such as an end marker, has its own id and parts the text around it.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        super().__init__()
        self.added = {token: np.uint32(i).tobytes() for token, i in added.items()}
        # Of tokens that begin at the same place the longest one counts; without any, nothing fits.
        self.marker = re.compile("(" + ("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)") + ")")
        self.bpe = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, stretch: str) -> bytes:
        ids = np.asarray(self.bpe.encode_ordinary(stretch), "<u4").tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        parts = self.marker.split(text)
        return b"".join(
            self.added[part] if i % 2 else b"".join(map(self.__getitem__, STRETCH.findall(part)))
            for i, part in enumerate(parts))


def _cut(vocabulary, end_id: int, room: int):
    end = np.uint32(end_id).tobytes()

    def run(batches):
        encode = Encoder(*vocabulary.value).encode
        task = TaskContext.get().partitionId()
        ranks = np.zeros(room + 1, np.int64)
        for batch in batches:
            for small in range(0, batch.num_rows, 256):
                rows = batch.slice(small, 256)
                out = []
                for key, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    total = len(ids) // 4
                    first = total % room or room
                    for piece, start in enumerate([0, *range(first, total, room)]):
                        length = first if start == 0 else room
                        out.append((key, piece, start, length, ids[4 * start:4 * (start + length)], task, int(ranks[length])))
                        ranks[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        rows.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()))],
                    names=["key", "piece", "start", "length", "ids", "task", "task_rank"])
    return run


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, room: int,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, piece, start, length and ids (uint32 bytes) of every piece, with its rank in its task.

    The tokenizer file is read on the driver and sent along. Documents over ``room`` tokens are cut
    into full pieces; the first one takes the remainder.
    """
    ship_with_tasks()
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(f.read()))
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        _cut(shared, end_id, room),
        f"key {kind}, piece int, start bigint, length bigint, ids binary, task int, task_rank bigint")


class Slot(NamedTuple):
    """Pieces ``first_rank`` on of one length fill ``bins`` bins from ``first_bin``, ``per_bin`` to a bin."""

    length: int
    first_rank: int
    bins: int
    per_bin: int
    first_bin: int
    offset: int


def _fullest(supply: dict[int, int], space: int) -> dict[int, int]:
    """The combination of available lengths with the greatest sum up to ``space``.

    Bit s of a reachable set tells that some combination sums to s. Lengths are added in chunks of
    1, 2, 4 ... copies, so every number of copies up to the supply can be formed.
    """
    full = (1 << (space + 1)) - 1
    reach, steps = 1, []
    for length in sorted((x for x in supply if x <= space), reverse=True):
        copies, chunk = min(supply[length], space // length), 1
        while copies > 0:
            chunk = min(chunk, copies)
            steps.append((length, chunk, reach))
            reach |= (reach << (length * chunk)) & full
            copies -= chunk
            chunk *= 2
            if reach >> space:
                break
        if reach >> space:
            break
    left, used = reach.bit_length() - 1, {}
    for length, chunk, before in reversed(steps):
        if not before >> left & 1:
            used[length] = used.get(length, 0) + chunk
            left -= length * chunk
    return used


def plan_bins(histogram: dict[int, int], room: int) -> list[Slot]:
    """Where pieces go, from the number of pieces of each length."""
    supply = {k: n for k, n in histogram.items() if n > 0}
    taken = dict.fromkeys(supply, 0)
    slots, next_bin = [], 0
    while supply:
        longest = max(supply)
        supply[longest] -= 1
        used = _fullest({k: n for k, n in supply.items() if n}, room - longest)
        supply[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        bins = min(supply[k] // n for k, n in used.items())
        offset = 0
        for length, per_bin in sorted(used.items(), reverse=True):
            slots.append(Slot(length, taken[length], bins, per_bin, next_bin, offset))
            offset += length * per_bin
            taken[length] += bins * per_bin
            supply[length] -= bins * per_bin
            if not supply[length]:
                del supply[length]
        next_bin += bins
    return slots


def pack(pieces: DataFrame, room: int) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences are filled from offset 0 without gaps.

    The pieces are written to the shared folder first: their ranks must stay as they are.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    by_length: dict[int, list[Slot]] = {}
    for slot in plan_bins(histogram, room):
        by_length.setdefault(slot.length, []).append(slot)
    plan = spark.createDataFrame(
        [(k, [tuple(s)[1:] for s in v]) for k, v in by_length.items()],
        "length bigint, slots array<struct<first_rank:bigint,bins:bigint,per_bin:bigint,first_bin:bigint,offset:bigint>>")
    # The plan has at most one row per length, so it may go to every executor.
    ranked = pieces.join(starts, ["length", "task"]).join(F.broadcast(plan), "length")
    rank = F.col("ahead") + F.col("task_rank")
    return (
        ranked.withColumn("rank", rank)
        .withColumn("slot", F.element_at(F.filter("slots", lambda s: s["first_rank"] <= F.col("rank")), -1))
        .withColumn("nth", F.col("rank") - F.col("slot.first_rank"))
        .select(
            "key", "piece", "start", "length", "ids",
            (F.col("slot.first_bin") + F.floor(F.col("nth") / F.col("slot.per_bin"))).alias("sequence_id"),
            (F.col("slot.offset") + F.col("nth") % F.col("slot.per_bin") * F.col("length")).alias("offset"))
    )
