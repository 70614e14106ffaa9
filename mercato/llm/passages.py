"""Near-duplicate passages across documents, found through compact windows.

Under a hash function the smallest shingle of a text splits it in two, and so on: the Cartesian tree of
its hashes. A node with its reach, a compact window, stands for every stretch inside the reach that
holds the node, as all of these have the same min-hash. Two passages that are alike share a stretch without
changes; windows as long as that stretch cannot miss it.

Windows with equal min-hashes meet in numpy, part of the hash space by part, and tell which documents to compare.
Of a frequent min-hash, only windows that share a second run of shingles nearby are compared, so a common phrase
does not bring all its documents together. Pairs with enough in common around the windows are then verified on their texts: runs of
equal shingles are followed over changed words, and the passage as a whole must be long and alike enough.

Every passage keeps its copy in the smallest document that has it. It begins and ends with a shingle
that both have.

Defined results for odd rows: null, blank and short texts hold no passage; rows without a key take no part;
rows that repeat a key are one document, so they are not held against each other; an empty table has no
passages; other columns are not carried along. Keys must be whole numbers.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.shared import text_buffer, written
from mercato.llm.shingles import SIZE, mix, shingle_hashes, text_parts
from mercato.workers import ship_with_tasks

AROUND = 44              # shingles on each side that a window is compared by
RUN = 7                  # shingles in a row that windows of a large group must share besides their min-hash
PLACES = 2 * AROUND + 2 - RUN
FEW = 10                 # groups up to this size are compared completely
ENTRIES_AT_ONCE = 1 << 22
OFTEN = 32               # windows of a min-hash so frequent in one part of a table are compared there first
WINDOWS_A_PART = 1 << 20
GAP = 12                 # words that may differ between two common runs
PAIRS_AT_ONCE = 1 << 20
_PLACES, _REPEAT = np.uint64((1 << 28) - 1), np.uint64(1 << 28)
_SCATTER = np.uint64(0x9E3779B1)
_GATHER = np.uint64(pow(0x9E3779B1, -1, 1 << 28))
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compact_windows(hashes: np.ndarray, edges: np.ndarray, width: int) -> np.ndarray:
    """The places whose hash is the smallest of some ``width`` places in a row of one text.

    The tree is built level by level for all texts at once. Of equal hashes the first one counts; only
    repeats right after each other are taken last and in scattered order, so that a text that repeats one
    word gives a low tree and not a chain.
    """
    place = np.arange(len(hashes), dtype=np.uint64)
    again = np.zeros(len(hashes), bool)
    for apart in (1, 2, 3):
        again[apart:] |= hashes[apart:] == hashes[:-apart]
    values = np.where(again, ~_PLACES | _REPEAT | (place * _SCATTER & _PLACES), hashes & ~(_PLACES | _REPEAT) | place)
    values = np.append(values, ~np.uint64(0))
    low, high = edges[:-1], edges[1:]
    found = []
    while True:
        wide = high - low >= width
        low, high = low[wide], high[wide]
        if not len(low):
            return np.concatenate([np.zeros(0, np.int64), *found])
        order = np.argsort(low)
        low, high = low[order], high[order]
        least = np.minimum.reduceat(values, np.column_stack([low, high]).ravel())[::2]
        centre = (np.where(least & _REPEAT, least * _GATHER, least) & _PLACES).astype(np.int64)
        found.append(centre)
        low, high = np.concatenate([low, centre + 1]), np.concatenate([centre, high])


def _context(shingles: np.ndarray, edges: np.ndarray, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Four bits of each shingle around: outwards to the left, then to the right; 0 beyond the text."""
    place = at[:, None] + np.concatenate([-np.arange(1, AROUND + 1), np.arange(1, AROUND + 1)])
    inside = (place >= edges[text][:, None]) & (place < edges[text + 1][:, None])
    bits = ((shingles >> np.uint64(8)) % np.uint64(15)).astype(np.uint8) + np.uint8(1)
    return np.where(inside, bits[np.where(inside, place, 0)], np.uint8(0))


def _in_common(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """About how many shingles around two windows are equal, also where words were put in or left out."""
    one, two = (np.concatenate([x[:, AROUND - 1::-1], np.ones((len(x), 1), np.uint8), x[:, AROUND:]], axis=1) for x in (one, two))
    seen = (one == two) & (one != 0)
    for shift in range(1, GAP + 1):
        for a, b, into in ((one[:, shift:], two[:, :-shift], seen[:, shift:]), (one[:, :-shift], two[:, shift:], seen[:, :-shift])):
            same = (a == b) & (a != 0)
            three = same[:, 2:] & same[:, 1:-1] & same[:, :-2]
            for i in range(3):
                into[:, i:i + three.shape[1]] |= three
    return seen.sum(1)


def _first_alike(key, doc, packed):
    """For each window the one of the smallest document among those with its min-hash and its surroundings.

    Windows of one document keep their order.
    """
    group = key
    for column in np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64).T:
        group = mix(group + column)
    order = np.lexsort((doc, group))
    first = np.empty(len(key), np.int64)
    first[order] = order[_begins(group[order])]
    return first


def _begins(ordered: np.ndarray) -> np.ndarray:
    """For each place the one where its run of equal values begins."""
    opens = np.ones(len(ordered), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(opens)[np.cumsum(opens) - 1]


def _all_pairs(rows: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Every pair of ``rows`` of one small class; classes lie together and begin at ``begin``."""
    pairs, place = [np.zeros((0, 2), np.int64)], np.arange(len(rows))
    for back in range(1, FEW):
        at = place[place - back >= begin]
        pairs.append(np.column_stack([rows[at], rows[at - back]]))
    return np.concatenate(pairs)


def _runs_around(context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each ``RUN`` shingles in a row around windows, and which of them lie within the text."""
    line = np.concatenate([context[:, AROUND - 1::-1], np.ones((len(context), 1), np.uint8), context[:, AROUND:]], axis=1)
    numbers, inside = np.zeros((len(line), PLACES), np.uint32), np.ones((len(line), PLACES), bool)
    for i in range(RUN):
        part = line[:, i:i + PLACES]
        numbers = numbers << np.uint32(4) | part
        inside &= part != 0
    return numbers, inside


def _sharing_runs(group: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of windows of a group that share a run around them, and which runs of each window many others share.

    Of a run that many share, only the pairs with the first window are given.
    """
    often = np.zeros((len(group), PLACES), bool)
    pairs = [np.zeros((0, 2), np.int64)]
    slices = len(group) * PLACES // ENTRIES_AT_ONCE + 1
    for part in range(slices):
        found = []
        for start in range(0, len(group), 1 << 15):
            numbers, inside = _runs_around(context[start:start + (1 << 15)])
            row, place = np.nonzero(inside & (numbers % np.uint32(slices) == part))
            found.append((row + start, place.astype(np.uint8), group[row + start] << np.uint64(4 * RUN) | numbers[row, place]))
        row, place, value = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(value, kind="stable")
        begin = _begins(value[order])
        size = np.bincount(begin, minlength=len(begin))[begin]
        row, place = row[order], place[order]
        many = size > FEW
        often[row[many], place[many]] = True
        few = np.flatnonzero((size > 1) & ~many)
        pairs.append(_distinct(np.concatenate([
            np.column_stack([row[many], row[begin[many]]]), _all_pairs(row[few], np.searchsorted(few, begin[few]))])))
    return _distinct(np.concatenate(pairs)), often


def _compare(key, doc, context, enough, stretch, needed):
    """Pairs (document, smaller document) to be verified, of windows ordered by min-hash and document.

    Small groups are compared completely. In large ones, windows meet if they also share a run around them that few
    have. Windows all of whose passage is made of runs that many have are held against one group leader after another,
    until one is alike.
    """
    found = [np.zeros((0, 2), np.int64)]

    def alike(rows, others):
        likely = np.zeros(len(rows), bool)
        for start in range(0, len(rows), 1 << 15):
            one, two = context[rows[start:start + (1 << 15)]], context[others[start:start + (1 << 15)]]
            same = ((one == two) & (one != 0)).sum(1) >= enough
            same[~same] = _in_common(one[~same], two[~same]) >= enough
            likely[start:start + (1 << 15)] = same
        found.append(_distinct(np.column_stack([doc[rows], doc[others]])[likely & (doc[rows] != doc[others])]))
        return likely

    begin = _begins(key)
    large = (np.bincount(begin, minlength=len(begin)) > FEW)[begin]
    few = np.flatnonzero(~large)
    alike(*_all_pairs(few, np.searchsorted(few, begin[few])).T)
    rows = np.flatnonzero(large)
    if len(rows):
        pairs, often = _sharing_runs(begin[rows].astype(np.uint64), context[rows])
        pairs = rows[pairs]
        alike(*pairs[doc[pairs[:, 0]] != doc[pairs[:, 1]]].T)
        total = np.cumsum(np.pad(often, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
        rows = rows[(total[:, stretch:] - total[:, :-stretch]).max(1) >= needed]
    while len(rows):
        leader = rows[_begins(key[rows])]
        rows = rows[~alike(rows, leader) & (rows != leader)]
    return _distinct(np.concatenate(found))


def _distinct(pairs: np.ndarray) -> np.ndarray:
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    keep = np.ones(len(pairs), bool)
    keep[1:] = (pairs[1:] != pairs[:-1]).any(1)
    return pairs[keep]


def _pack_hashes(hashes: np.ndarray) -> bytes:
    """The upper 48 bits: the few windows that then meet by chance are told apart by their surroundings."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpack_hashes(data: bytes) -> np.ndarray:
    return np.pad(np.frombuffer(data, np.uint8).reshape(-1, 6), ((0, 0), (2, 0))).view("<u8").ravel().astype(np.uint64)


def _pack_ids(ids: np.ndarray) -> bytes:
    """Differences, first the lowest byte of all, then the next: Spark's compression leaves little of the zeros."""
    return np.diff(ids, prepend=np.int64(0)).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_ids(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view("<i8").ravel(), dtype=np.int64)


def _scatter(bits: int, width: int, enough: float):
    """Windows by part of the hash space; frequent min-hashes leave only windows that others agree with."""
    def run(batches):
        for keys, data, bounds in text_parts(batches):
            shingles, edges = shingle_hashes(data, bounds)
            ids = keys.to_numpy(zero_copy_only=False).astype(np.int64)
            at = np.sort(compact_windows(mix(shingles + np.uint64(1)), edges, width))
            text = np.searchsorted(edges, at, "right") - 1
            key, doc = shingles[at], ids[text]
            context = _context(shingles, edges, at, text)
            packed = context[:, ::2] << 4 | context[:, 1::2]
            _, place, counts = np.unique(key, return_inverse=True, return_counts=True)
            often = np.flatnonzero(counts[place] >= OFTEN)
            out = []
            keep = np.ones(len(key), bool)
            if len(often):
                # A window whose surroundings equal those of a smaller document needs no other partner.
                first = often[_first_alike(key[often], doc[often], packed[often])]
                keep[often] = first == often
                again = often[(doc[first] != doc[often]) & ((context[often] != 0).sum(1) >= enough)]
                found = _distinct(np.column_stack([doc[again], doc[first[np.searchsorted(often, again)]]]))
                out.append((-1 - int(ids[0] & 0xFFFF), found[:, 0].tobytes(), found[:, 1].tobytes(), b""))
            high = (key >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(high.astype(np.uint16) if bits <= 16 else high, kind="stable")
            order = order[keep[order]]
            high = high[order]
            cuts = np.flatnonzero(np.diff(high, prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                rows = order[a:b]
                out.append((int(high[a]), _pack_hashes(key[rows]), _pack_ids(doc[rows]), packed[rows].tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*out))],
                    names=["part", "a", "b", "c"])
    return run


def _meet(enough: float, stretch: int, needed: int):
    def run(table: pa.Table) -> pa.Table:
        def joined(column, dtype):
            return np.frombuffer(b"".join(table[column].to_pylist()), dtype)

        if table["part"][0].as_py() < 0:
            return pa.table({"doc": joined("a", np.int64), "other": joined("b", np.int64)})
        key = _unpack_hashes(b"".join(table["a"].to_pylist()))
        doc = np.concatenate([_unpack_ids(ids) for ids in table["b"].to_pylist()])
        # Windows of one document come in the order of its text, and stay in it.
        order = np.lexsort((doc, key))
        again = np.zeros(len(key) + 1, bool)
        again[1:-1] = key[order][1:] == key[order][:-1]
        rows = order[again[1:] | again[:-1]]
        key, doc, packed = key[rows], doc[rows], joined("c", np.uint8).reshape(-1, AROUND)[rows]
        first = _first_alike(key, doc, packed)
        whole = ((packed >> 4 != 0).sum(1) + (packed & 15 != 0).sum(1) >= enough) & (doc[first] != doc)
        same = np.column_stack([doc, doc[first]])[whole]
        rows = np.flatnonzero(first == np.arange(len(first)))
        packed = packed[rows]
        context = np.stack([packed >> 4, packed & 15], axis=2).reshape(-1, 2 * AROUND)
        found = _distinct(np.concatenate([same, _compare(key[rows], doc[rows], context, enough, stretch, needed)]))
        return pa.table({"doc": found[:, 0], "other": found[:, 1]})
    return run


def unchanged_run(least: int, share: float) -> int:
    """So many shingles in a row are equal in any two passages of ``least`` shingles with ``share`` in common.

    A change costs both passages at least ``SIZE`` - 1 shingles, so many changes need long passages.
    """
    lost = SIZE - 1
    return max(1, min([least, *(
        int((max(least, lost * n * (1 + share) / (1 - share)) - lost * n) / (n + 1)) for n in range(1, least) if share < 1)]))


def common_runs(one: np.ndarray, two: np.ndarray, edges: np.ndarray, others: np.ndarray) -> np.ndarray:
    """(pair, place in one, place in two, length) of all longest runs of equal shingles, in order.

    ``one`` and ``two`` hold the shingles of many pairs of texts end to end, each pair's bounds in ``edges``
    and ``others``.
    """
    pairs = np.arange(1, len(edges), dtype=np.uint64)
    one, two = (mix(x + np.repeat(pairs, np.diff(e)) * _SCATTER) for x, e in ((one, edges), (two, others)))
    opens_one, opens_two = np.zeros(len(one) + 1, bool), np.zeros(len(two) + 1, bool)
    opens_one[edges] = opens_two[others] = True
    order = np.argsort(two, kind="stable")
    ordered = two[order]
    low = np.searchsorted(ordered, one, "left")
    places = np.flatnonzero(ordered[np.minimum(low, len(two) - 1)] == one) if len(two) else np.zeros(0, np.int64)
    low = low[places]
    counts = np.searchsorted(ordered, one[places], "right") - low
    total = np.concatenate([[0], np.cumsum(counts)])
    firsts, lasts, done = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)], 0
    while done < len(places):
        # Texts that repeat themselves have many equal pairs; only the ends of runs are kept.
        stop = max(done + 1, int(np.searchsorted(total, total[done] + PAIRS_AT_ONCE, "right")) - 1)
        some = counts[done:stop]
        i = np.repeat(places[done:stop], some)
        j = order[np.arange(len(i)) - np.repeat(total[done:stop] - total[done] - low[done:stop], some)]
        starts = opens_one[i] | opens_two[j] | (one[i - 1] != two[j - 1])
        ends = opens_one[i + 1] | opens_two[j + 1]
        ends[~ends] = one[i[~ends] + 1] != two[j[~ends] + 1]
        firsts.append(np.column_stack([i, j])[starts])
        lasts.append(np.column_stack([i, j])[ends])
        done = stop
    first, last = (x[np.lexsort((x[:, 0], x[:, 0] - x[:, 1]))] for x in (np.concatenate(firsts), np.concatenate(lasts)))
    pair = np.searchsorted(edges, first[:, 0], "right") - 1
    runs = np.column_stack([pair, first[:, 0] - edges[pair], first[:, 1] - others[pair], last[:, 0] - first[:, 0] + 1])
    return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def _bands(runs: np.ndarray, enough: float) -> list[np.ndarray]:
    """Runs that may belong to one passage, as they lie about equally far apart in both texts."""
    if not len(runs):
        return []
    apart = runs[:, 1] - runs[:, 2]
    order = np.lexsort((apart, runs[:, 0]))
    opens = np.diff(runs[order, 0], prepend=-1) != 0
    opens |= np.diff(apart[order], prepend=0) > GAP + 2 * SIZE
    band = np.empty(len(runs), np.int64)
    band[order] = np.cumsum(opens) - 1
    keep = np.flatnonzero((np.bincount(band, runs[:, 3]) >= enough)[band])
    keep = keep[np.argsort(band[keep], kind="stable")]
    return np.split(runs[keep], np.flatnonzero(np.diff(band[keep])) + 1) if len(keep) else []


def _next_run(rows: list[list[int]], starts: list[int], at: int) -> tuple[int, int]:
    """The run that follows and leaves out the fewest words of both texts, and by how much the two overlap; -1 for none."""
    end_i, end_j = rows[at][0] + rows[at][2], rows[at][1] + rows[at][2]
    # Runs may overlap a little where a word was put in between equal ones.
    first = max(at + 1, bisect_left(starts, end_i - SIZE + 1))
    best, chosen, overlap = 1 << 62, -1, 0
    for n in range(first, bisect_left(starts, end_i + GAP + SIZE + 1, first)):
        i, j, length = rows[n]
        skip_i, skip_j = i - end_i, j - end_j
        over = max(0, -min(skip_i, skip_j))
        if over < min(length, SIZE) and skip_j <= GAP + SIZE and abs(skip_i) + abs(skip_j) < best:
            best, chosen, overlap = abs(skip_i) + abs(skip_j), n, over
    return chosen, overlap


def shared_passages(runs: np.ndarray, min_words: int, share: float) -> list[tuple[int, int]]:
    """(first word, words) of the passages of a text that another one has too, from their common runs.

    Runs of equal shingles are followed over changed words. What counts is the whole: at least ``min_words``
    in both texts, and ``share`` of all its shingles in common.
    """
    least, found, reach = min_words - SIZE + 1, [], 0
    rows, following = runs.tolist(), {}
    starts = [i for i, _, _ in rows]
    for start, (i, j, length) in enumerate(rows):
        if i + length <= reach:
            continue
        common, at = length, start
        best = i + length if length >= least else 0
        while True:
            if at not in following:
                following[at] = _next_run(rows, starts, at)
            at, over = following[at]
            if at < 0:
                break
            first_i, first_j, length = rows[at]
            common += length - over
            sizes = first_i + length - i, first_j + length - j
            spare = common - share * (sum(sizes) - common)
            if min(sizes) >= least and spare >= 0:
                best = first_i + length
            # What follows is then long enough without this beginning, or too short to make up for it.
            if spare < -least:
                break
        if best > reach:
            found.append((i, best - i + SIZE - 1))
            reach = best
    return found


def _shrink(batches):
    """Texts compressed one by one: they travel with a third less than what Spark's own compression leaves."""
    for batch in batches:
        texts = [text and zlib.compress(text, 1) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["key", "text"])


def _unshrunk(column: pa.Array) -> pa.Array:
    return pa.array([text and zlib.decompress(text) for text in column.to_pylist()], pa.large_binary())


def _verify(min_words: int, share: float):
    """Passages of each pair of documents, measured on the words of both."""
    # Two passages of the least length have so many shingles in common.
    enough = 2 * (min_words - SIZE + 1) * share / (1 + share)

    def run(batches):
        for batch in batches:
            for small in range(0, batch.num_rows, 256):
                rows = batch.slice(small, 256)
                (one, edges), (two, others) = (shingle_hashes(*text_buffer(_unshrunk(rows.column(c)))) for c in (2, 3))
                runs = common_runs(one, two, edges, others)
                docs, kept = rows.column(0).to_pylist(), rows.column(1).to_pylist()
                out = [(docs[band[0, 0]], first, size, kept[band[0, 0]]) for band in _bands(runs, enough)
                       for first, size in shared_passages(band[:, 1:], min_words, share)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["doc", "first_word", "n_words", "kept_in"])
    return run


def _widest(batches):
    """As few passages of each document as cover all words that any of them covers."""
    for batch in batches:
        out = []
        for doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            reach, chosen = 0, None
            for p in sorted(found, key=lambda p: (p["first_word"], -p["n_words"], p["kept_in"])):
                if chosen and p["first_word"] > reach:
                    out.append((doc, *chosen.values()))
                    reach, chosen = chosen["first_word"] + chosen["n_words"], None
                if p["first_word"] + p["n_words"] > (chosen["first_word"] + chosen["n_words"] if chosen else reach):
                    chosen = p
            if chosen:
                out.append((doc, *chosen.values()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["doc", "first_word", "n_words", "kept_in"])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = 50, share: float = 0.75) -> DataFrame:
    """``key``, first_word (from 0), n_words and kept_in for every passage that a smaller document, kept_in, has too.

    ``share`` is the least part of the shingles of both passages that they have in common.
    """
    ship_with_tasks()
    source = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
    width = unchanged_run(min_words - SIZE + 1, share)
    # Three quarters of what the shortest passages have in common; the rest may lie in very short runs.
    enough = 0.75 * 2 * (min_words - SIZE + 1) * share / (1 + share)
    # A changed word costs a passage ``SIZE`` shingles, and the runs that hold them.
    least = min_words - SIZE + 1
    changes = int(least * (1 - share) / (1 + share)) // SIZE
    stretch = min(max(1, least - RUN + 1), PLACES)
    needed = max(1, stretch - changes * (SIZE + RUN - 1))
    # About two windows for each ``width`` words of six bytes.
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(6, (size * 2 // (6 * width * WINDOWS_A_PART)).bit_length())
    pairs = (
        source.mapInArrow(_scatter(bits, width, enough), "part int, a binary, b binary, c binary")
        .groupBy("part").applyInArrow(_meet(enough, stretch, needed), "doc bigint, other bigint").distinct())
    # The shorter text of a pair travels to the longer one, so a very long text moves once and not to each partner.
    sizes = source.groupBy("key").agg(F.max(F.octet_length("text")).alias("size"))
    for side in ("doc", "other"):
        pairs = pairs.join(sizes.select(F.col("key").alias(side), F.col("size").alias(f"{side}_size")), side)
    shorter = F.col("doc_size") < F.col("other_size")
    # Written first: if there are few pairs, they are sent to the texts, and only texts that are compared move.
    pairs = written(pairs.select(
        F.when(shorter, F.col("doc")).otherwise(F.col("other")).alias("short"),
        F.when(shorter, F.col("other")).otherwise(F.col("doc")).alias("long")), "pairs")
    # Both joins take the texts as they are, so Spark shuffles them once for the two; names follow after each join.
    texts = source.mapInArrow(_shrink, "key bigint, text binary")
    short = pairs.join(texts, F.col("short") == F.col("key")).select("short", "long", F.col("text").alias("short_text"))
    long = texts.join(pairs.select("long").distinct(), F.col("key") == F.col("long"), "left_semi")
    # Passages are kept in the document with the smaller key.
    swapped = F.col("short") > F.col("long")
    columns = "doc bigint, first_word bigint, n_words bigint, kept_in bigint"
    return (
        short.join(long, F.col("long") == F.col("key")).select(
            F.greatest("short", "long").alias("doc"), F.least("short", "long").alias("other"),
            F.when(swapped, F.col("short_text")).otherwise(F.col("text")).alias("one"),
            F.when(swapped, F.col("text")).otherwise(F.col("short_text")).alias("two"))
        .mapInArrow(_verify(min_words, share), columns)
        .groupBy("doc").agg(F.collect_list(F.struct("first_word", "n_words", "kept_in")).alias("found"))
        .mapInArrow(_widest, columns).withColumnRenamed("doc", key)
    )


def _cut(batches):
    for batch in batches:
        texts = []
        for text, cuts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if cuts:
                words = [m.span() for m in WORD.finditer(text)]
                parts, at = [], 0
                for cut in sorted(cuts, key=lambda c: c["first_word"]):
                    parts.append(text[at:words[cut["first_word"]][0]])
                    after = cut["first_word"] + cut["n_words"]
                    at = words[after][0] if after < len(words) else len(text)
                text = "".join([*parts, text[at:]])
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])


def without_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the ``passages`` cut out of their texts; all columns are kept."""
    ship_with_tasks()
    # Written, as both parts of the result need them; if there are few, no text has to move.
    cuts = written(passages.select(key, "first_word", "n_words"), "passages").groupBy(F.col(key).cast("bigint").alias("_key")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("_cuts"))
    joined = docs.join(cuts, docs[key].cast("bigint") == cuts["_key"], "left")
    row = F.struct(*[joined[c] for c in docs.columns if c != text])
    whole = joined.select(row.alias("row"), F.col(text).alias("text"), "_cuts")
    kind = whole.schema["row"].dataType.simpleString()
    cut = whole.where("_cuts IS NOT NULL").mapInArrow(_cut, f"row {kind}, text string")
    both = whole.where("_cuts IS NULL").select("row", "text").unionAll(cut)
    return both.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
