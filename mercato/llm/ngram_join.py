"""N-gram Jaccard join with token-combination prefixes.

Two texts are linked when their sets of five-word shingles overlap enough. Sets that are equal are
joined as one. All shingles are counted first, in numpy, so that sets can be read from their rarest
shingle to their most frequent one. Two sets that are similar must then share a shingle in their
prefixes, a quarter of each set; shingles found in one set only can never be that one, so few
entries remain to be indexed.

Rare shingles are indexed singly. Where a prefix reaches into the frequent ones, it is extended by k - 1
shingles: two similar sets now share at least k shingles there, and of k shingles in k - 1 colours two
have the same colour. So pairs of frequent shingles of one colour are indexed in place of single ones.

Sets that share an index entry are compared with one set of the entry first. Only entries whose sets are
not yet all connected are looked at again, pair by pair in small entries and in blocks of bounded size
in large families, where sets outside the largest component are held against all others. No link that
connects different components is lost, and no group of copies is expanded into its pairs.

Defined results for odd rows: null and blank texts have no shingles and are linked with nothing;
repeated rows and repeated keys are judged by their texts; an empty table stays empty; input columns
other than key and text are not carried along. Sets are told apart by hashes of 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.shared import written
from mercato.llm.shingles import mix, shingle_hashes, text_parts
from mercato.workers import ship_with_tasks

FREQUENT = 64            # shingles in so many sets or more form the frequent class
SHINGLES_A_PART = 1 << 22
PAIRED_ENTRY = 32        # entries of more sets are compared in blocks
BLOCK = 2000


def _sets(batches):
    """(keys, shingles, bounds, set hashes) of some texts at a time; each text's shingles sorted and distinct."""
    for keys, data, bounds in text_parts(batches):
        shingles, edges = shingle_hashes(data, bounds)
        for a, b in zip(edges[:-1], edges[1:]):
            shingles[a:b].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[edges[:-1][edges[:-1] < len(new)]] = True
        edges = np.concatenate([[0], np.cumsum(new)])[edges]
        shingles = shingles[new]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)))])
        names = mix(total[edges[1:]] - total[edges[:-1]] + np.diff(edges).astype(np.uint64)).view(np.int64)
        yield keys, shingles, edges, names


def _describe(batches):
    for keys, _, edges, names in _sets(batches):
        yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(edges)), pa.array(names)], names=["key", "n", "name"])


def _scatter(bits: int):
    """Shingles by part of the hash space: rows of (part, high, names, counts, shingles).

    A shingle that is frequent among the texts at hand is known to be so everywhere. Its sets need no
    counting, so they go to a part of their own (below 0), and one mention of it to the part that counts.
    """
    def run(batches):
        for _, shingles, edges, names in _sets(batches):
            _, one_each = np.unique(names, return_index=True)
            keep = np.zeros(len(names), bool)
            keep[one_each] = True
            rows = np.repeat(np.arange(len(names)), np.diff(edges))
            shingles, rows = shingles[keep[rows]], rows[keep[rows]]
            if not len(shingles):
                continue
            common, counts = np.unique(shingles, return_counts=True)
            common = common[counts >= FREQUENT]
            known = np.isin(shingles, common)
            out = []
            for chosen, direct in ((~known, False), (known, True)):
                s, r = shingles[chosen], rows[chosen]
                high = (s >> np.uint64(64 - bits)).astype(np.int32)
                order = np.argsort(high.astype(np.uint16) if bits <= 16 else high, kind="stable")
                s, r, high = s[order].astype(np.uint32), r[order], high[order]
                cuts = np.flatnonzero(np.diff(high, prepend=-1))
                for a, b in zip(cuts, np.append(cuts[1:], len(s))):
                    begins = np.flatnonzero(np.diff(r[a:b], prepend=-1))
                    own = names[r[a:b][begins]]
                    part = -1 - int(own[0] & 0xFFFF) if direct else int(high[a])
                    out.append((part, int(high[a]), own.tobytes(),
                                np.diff(begins, append=b - a).astype(np.uint32).tobytes(), s[a:b].tobytes()))
            high = (common >> np.uint64(64 - bits)).astype(np.int32)
            for part in np.unique(high):
                out.append((int(part), int(part), b"", b"", common[high == part].astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                names=["part", "high", "names", "counts", "shingles"])
    return run


def _shared(table: pa.Table) -> pa.Table:
    """The shingles of a part that are in two sets or more, by set.

    A shingle's code begins with its number of sets (``FREQUENT`` at most), so codes sort by rarity.
    """
    def joined(column, dtype, rows=slice(None)):
        return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x, dtype) for x in table[column].to_pylist()[rows])])

    names = np.repeat(joined("names", np.int64), joined("counts", np.uint32))
    if table["part"][0].as_py() < 0:
        high = np.repeat(table["high"].to_numpy().astype(np.int64), [len(x) // 4 for x in table["shingles"].to_pylist()])
        code = (np.int64(FREQUENT) << np.int64(56)) | (high << np.int64(32)) | joined("shingles", np.uint32).astype(np.int64)
    else:
        mentions = np.array([not x for x in table["names"].to_pylist()])
        parts = [np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()]
        known = np.concatenate([np.zeros(0, np.uint32), *(p for p, m in zip(parts, mentions) if m)])
        shingles = np.concatenate([np.zeros(0, np.uint32), *(p for p, m in zip(parts, mentions) if not m)])
        order = np.argsort(shingles, kind="stable")
        shingles, names = shingles[order], names[order]
        again = np.zeros(len(shingles) + 1, bool)
        again[1:-1] = shingles[1:] == shingles[:-1]
        keep = again[1:] | again[:-1] | np.isin(shingles, known)
        shingles, names = shingles[keep], names[keep]
        order = np.lexsort((names, shingles))
        shingles, names = shingles[order], names[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (names[1:] != names[:-1])
        shingles, names = shingles[new], names[new]
        _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        sets = np.where(np.isin(shingles, known), FREQUENT, np.minimum(counts[place], FREQUENT))
        code = (sets.astype(np.int64) << np.int64(56)) | (np.int64(table["high"][0].as_py()) << np.int64(32)) | shingles.astype(np.int64)
        code, names = code[sets > 1], names[sets > 1]
    order = np.argsort(names, kind="stable")
    code, names = code[order], names[order]
    begins = np.flatnonzero(np.diff(names, prepend=names[0] - 1 if len(names) else 0)) if len(names) else np.zeros(0, np.int64)
    codes = pa.ListArray.from_arrays(pa.array(np.append(begins, len(code)).astype(np.int32)), pa.array(code))
    return pa.table({"name": names[begins], "codes": codes})


def _index_keys(n: int, codes: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a set of ``n`` shingles; ``codes`` are those it shares, from rare to frequent."""
    own = n - len(codes)
    prefix = n - -(-percent * n // 100) + 1 - own
    frequent = np.int64(FREQUENT) << np.int64(56)
    if codes[prefix - 1] < frequent:
        return codes[:prefix]
    # A pair goes by the size class of its smaller set, so a set also serves the class below
    # where a similar set can be in it.
    level = n.bit_length() - 1
    levels = [level] + [level - 1] * (level > 0 and percent * n < 100 << level)
    keys = []
    for each in levels:
        colours = max(1, (1 << each) // 8)
        reach = codes[:prefix + colours]
        keys.append(reach[reach < frequent])
        often = reach[reach >= frequent]
        colour = mix(often.view(np.uint64)) % np.uint64(colours)
        order = np.argsort(colour, kind="stable")
        often, colour = often[order].view(np.uint64), colour[order]
        apart = 1
        while apart < len(often) and (same := colour[apart:] == colour[:-apart]).any():
            pair = mix(often[:-apart][same] * np.uint64(3) + mix(often[apart:][same] + np.uint64(each)))
            keys.append(-1 - (pair >> np.uint64(1)).astype(np.int64))
            apart += 1
    return np.unique(np.concatenate(keys))


def _with_keys(percent: int):
    def run(batches):
        for batch in batches:
            sizes, codes = batch.column(1).to_pylist(), batch.column(2)
            keys = [_index_keys(n, np.asarray(c.values), percent) for n, c in zip(sizes, codes)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys, pa.list_(pa.int64()))], names=["name", "n", "codes", "keys"])
    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are similar."""
    one = sets.select(F.col("name").alias("a"), F.col("n").alias("na"), F.col("codes").alias("ca"))
    two = sets.select(F.col("name").alias("b"), F.col("n").alias("nb"), F.col("codes").alias("cb"))
    near = (F.col("na") * 100 >= F.col("nb") * percent) & (F.col("nb") * 100 >= F.col("na") * percent)
    both = F.size(F.array_intersect("ca", "cb"))
    return pairs.join(one, "a").join(two, "b").where(
        near & ((100 + percent) * both >= percent * (F.col("na") + F.col("nb")))).select("a", "b")


def _block_links(percent: int):
    """Links of a block's outer sets to its others, one for each component they reach."""
    def run(table: pa.Table) -> pa.Table:
        outer = table["outer"].to_numpy()
        names, labels, n = (table[c].to_numpy() for c in ("name", "label", "n"))
        codes = [np.asarray(c.values) for c in table["codes"]]
        held = np.flatnonzero(~outer)
        values, rows = np.concatenate([codes[i] for i in held]), np.repeat(np.arange(len(held)), [len(codes[i]) for i in held])
        order = np.argsort(values, kind="stable")
        values, rows = values[order], rows[order]
        found = []
        for i in np.flatnonzero(outer):
            a, b = np.searchsorted(values, codes[i], "left"), np.searchsorted(values, codes[i], "right")
            size = b - a
            at = np.arange(size.sum()) + np.repeat(a - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
            common = np.bincount(rows[at], minlength=len(held))
            close = held[(100 + percent) * common >= percent * (n[held] + n[i])]
            close = close[labels[close] != labels[i]]
            found += [(names[i], names[close[k]]) for k in np.unique(labels[close], return_index=True)[1]]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})
    return run


def _family_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components within families: sets connected by the large entries (key, name, label)."""
    pivots = entries.groupBy("key").agg(F.min("name").alias("b"))
    families = connected_components(entries.join(pivots, "key").select(F.col("name").alias("a"), "b"))
    members = written(
        families.withColumnRenamed("label", "family")
        .join(entries.select(F.col("name").alias("node"), "label").distinct(), "node")
        .select("family", F.col("node").alias("name"), "label"), "families")
    counts = members.groupBy("family", "label").agg(F.count("*").alias("c"))
    largest = counts.groupBy("family").agg(
        F.max_by("label", F.struct("c", "label")).alias("largest"), F.sum("c").alias("all"), F.max("c").alias("most"))
    largest = largest.where("all > most").select(
        "family", "largest", F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks"),
        F.ceil((F.col("all") - F.col("most")) / BLOCK).cast("int").alias("outer_blocks"))
    rows = members.join(largest, "family").join(sets.select("name", "n", "codes"), "name")
    h = F.xxhash64("name")
    inner = rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1))).select(
        "family", "i", F.pmod(h, F.col("blocks")).cast("int").alias("j"), F.lit(False).alias("outer"), "name", "label", "n", "codes")
    outer = rows.where("label <> largest").withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.pmod(h, F.col("outer_blocks")).cast("int").alias("i"), "j", F.lit(True).alias("outer"), "name", "label", "n", "codes")
    return inner.unionByName(outer).groupBy("family", "i", "j").applyInArrow(_block_links(percent), "a bigint, b bigint")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``key``, n_shingles and component_id of every row.

    component_id is the smallest key among all texts that can be reached over links; two texts are linked
    when their common shingles make up at least ``percent`` of those in either.
    """
    ship_with_tasks()
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    info = written(source.mapInArrow(_describe, f"key {kind}, n bigint, name bigint"), "sets")
    total = info.agg(F.sum("n")).first()[0] or 0
    bits = max(6, (total // SHINGLES_A_PART).bit_length())
    shared = (
        source.mapInArrow(_scatter(bits), "part int, high int, names binary, counts binary, shingles binary")
        .groupBy("part").applyInArrow(_shared, "name bigint, codes array<bigint>")
        .groupBy("name").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes"))
    )
    sizes = info.where("n > 0").groupBy("name").agg(F.min("n").alias("n"))
    # A set that shares too few of its shingles with any others cannot be similar to one.
    sets = written(
        shared.join(sizes, "name").where(F.size("codes") * 100 >= F.col("n") * percent).select("name", "n", "codes")
        .mapInArrow(_with_keys(percent), "name bigint, n bigint, codes array<bigint>, keys array<bigint>"), "index")
    entries = sets.select("name", F.explode("keys").alias("key"))

    pivots = entries.groupBy("key").agg(F.count("*").alias("c"), F.min("name").alias("b")).where("c > 1")
    pairs = entries.join(pivots, "key").where("name <> b").select(F.col("name").alias("a"), "b").distinct()
    links = written(_similar(pairs, sets, percent), "first-links")

    labels = connected_components(links)
    placed = entries.join(labels.withColumnRenamed("node", "name"), "name", "left").withColumn(
        "label", F.coalesce("label", "name"))
    open_keys = placed.groupBy("key").agg(
        F.count("*").alias("c"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key", "c")
    unsettled = written(placed.join(open_keys, "key"), "unsettled")
    few = unsettled.where(F.col("c") <= PAIRED_ENTRY)
    other = few.select("key", F.col("name").alias("b"), F.col("label").alias("other"))
    pairs = few.join(other, "key").where("name < b AND label <> other").select(F.col("name").alias("a"), "b").distinct()
    many = unsettled.where(F.col("c") > PAIRED_ENTRY).select("key", "name", "label")
    more = _similar(pairs, sets, percent).unionAll(_family_links(many, sets, percent))

    labels = connected_components(links.unionAll(more)).withColumnRenamed("node", "name")
    grouped = info.join(labels, "name", "left").withColumn("label", F.coalesce("label", "name"))
    least = grouped.where("n > 0").groupBy("label").agg(F.min("key").alias("least"))
    return grouped.join(least, "label", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("key")).alias("component_id"))
