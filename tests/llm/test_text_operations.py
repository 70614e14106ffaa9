"""Operations on texts against plain Python versions, over small rows made up for these tests.

The rows hold nulls, blanks, repeated rows, ties and columns whose names clash with those of results.
"""

from __future__ import annotations

import os
import pickle
import random
import re
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercato.llm import language_id, mixing, ngram_join, packing, passages, quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n int, shard int, words string"


def sentence(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choices("abcdeéü", k=rng.randint(2, 7))) for _ in range(size)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base, passage = sentence(rng, 90), sentence(rng, 60)
    rows: list[tuple[int | None, str | None]] = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, "one  TWO"), (None, "lost key")]
    for i in range(10, 60):  # a family of copies around the threshold
        copy = list(base)
        for at in rng.sample(range(90), rng.randint(0, 4)):
            copy[at] = "x" + str(rng.random())
        rows.append((i, " ".join(copy)))
    for i in range(60, 80):  # texts of their own that share a passage
        own = sentence(rng, rng.randint(5, 80))
        at = rng.randint(0, len(own))
        rows.append((i, " ".join(own[:at] + passage + own[at:])))
    rows += [(i, " ".join(sentence(rng, 70))) for i in range(80, 100)]
    return [*rows, rows[10], (200, "go " * 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, "xx", None if i is None else f"s{i % 3}", 0, 7, 9, "w") for i, t in texts], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_join_finds_the_components_of_all_pairs(docs, texts):
    sets = [(i, shingles(t)) for i, t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            one, two = sets[a][1], sets[b][1]
            if one and two and 100 * len(one & two) >= 75 * len(one | two) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((s[0] for s, h in zip(sets, group) if h == g and s[0] is not None), default=None) for g in group}
    expected = sorted(((i, len(s), least[g] if s else i) for (i, s), g in zip(sets, group)), key=str)
    got = ngram_join.similar_texts(docs).collect()
    assert sorted(map(tuple, got), key=str) == expected
    assert len({g for (i, _), g in zip(sets, group) if i and 10 <= i < 60}) > 1


def test_a_very_short_text_may_be_a_frequent_shingle(spark):
    """The shortest text is one shingle, which many others hold: it has its own entry and no partner."""
    rng = random.Random(4)
    rows = [(i, " ".join(["ab cd ef gh ij", *sentence(rng, size)])) for i in range(100) for size in [i % 3 + 1]]
    rows += [(100, "ab cd ef gh ij"), (101, "AB cd ef gh ij")]
    got = {r.doc_id: r.component_id for r in ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[100] == got[101] == 100 and len(set(got.values())) == 101


def test_large_families_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    rng = random.Random(9)
    base = sentence(rng, 60)
    rows = []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(60), rng.randint(1, 3)):
            copy[at] = f"y{rng.random()}"
        rows.append((i, " ".join(copy)))
    sets = [shingles(t) for _, t in rows]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    got = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: group.index(group[i]) for i in range(150)}


def test_passages_repeat_earlier_documents_and_can_be_cut(spark, docs, texts):
    found = passages.repeated_passages(docs)
    rows = found.collect()
    by_id = {i: WORD.findall(t or "") for i, t in texts}
    assert {r.doc_id for r in rows} >= set(range(61, 80))
    assert not {r.doc_id for r in rows} & {1, 2, 3, 4, 5, 60, *range(80, 100), 200}
    for r in rows:
        assert r.kept_in < r.doc_id
        own = shingles(" ".join(by_id[r.doc_id][r.first_word:r.first_word + r.n_words]))
        assert len(own & shingles(" ".join(by_id[r.kept_in]))) >= 0.5 * len(own)
    cut = passages.without_passages(docs, found)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    left = {r.doc_id: WORD.findall(r.text or "") for r in cut.collect()}
    for i in range(61, 80):
        assert len(left[i]) <= len(by_id[i]) - 60 + 6
    assert all(left[i] == by_id[i] for i in (60, 80, 200))


def test_passages_are_measured_in_one_document(spark):
    """Neighbouring lines known from two documents are no passage of either, nor is a run below the least length."""
    rng = random.Random(11)
    first, second, short, whole = (sentence(rng, n) for n in (30, 30, 47, 50))
    texts = [first + sentence(rng, 40), second + sentence(rng, 40), sentence(rng, 40) + first + second + sentence(rng, 40),
             short + sentence(rng, 30), sentence(rng, 30) + short + sentence(rng, 30),
             whole + sentence(rng, 30), sentence(rng, 30) + whole + sentence(rng, 30)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert [tuple(r) for r in passages.repeated_passages(table).collect()] == [(6, 30, 50, 5)]


def test_passages_are_found_whichever_word_is_changed(spark):
    rng = random.Random(12)
    rows, expected = [], set()
    for at in range(55):
        for kind in range(3):  # another word, one more, one less
            passage = sentence(rng, 55)
            copy = passage[:at] + [["changed"], ["added", passage[at]], []][kind] + passage[at + 1:]
            rows += [sentence(rng, 40) + passage + sentence(rng, 40), sentence(rng, 40) + copy + sentence(rng, 40)]
            expected.add((len(rows) - 1, len(rows) - 2))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    found = passages.repeated_passages(table).collect()
    assert {(r.doc_id, r.kept_in) for r in found} == expected
    assert all(r.first_word >= 40 and 50 <= r.n_words <= 56 for r in found)


def test_passages_of_common_phrases_are_found(spark):
    """Each pair of documents differs in one word; both halves of its passage stand in forty documents."""
    rng = random.Random(5)
    left, right = ([sentence(rng, 27) for _ in range(20)] for _ in range(2))
    rows = [sentence(rng, 30) + a + sentence(rng, 1) + b + sentence(rng, 30) for a in left for b in right for _ in range(2)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], "doc_id bigint, text string")
    found = {(r.doc_id, r.kept_in) for r in passages.repeated_passages(table).collect()}
    assert found == {(i + 1, i) for i in range(0, len(rows), 2)}


def test_texts_with_passages_are_shuffled_once(spark, docs):
    """Where joins shuffle, as on large tables, both sides of a pair take their text from the same shuffle."""
    large = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in large}
    try:
        for name, value in large.items():
            spark.conf.set(name, value)
        plan = passages.repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("MapInArrow _shrink") == 1


def test_windows_are_sent_in_little_more_than_their_surroundings():
    rng = random.Random(5)
    ids = [*range(1_000_000, 1_000_300), -(1 << 63), (1 << 63) - 1, 0]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([" ".join(sentence(rng, 200)).encode() for _ in ids], pa.binary())], names=["key", "text"])
    rows = [r for sent in passages._scatter(2, 16, 40.0)([batch]) for r in sent.to_pylist()]
    windows = sum(len(r["c"]) for r in rows) // passages.AROUND
    size = sum(len(pa.compress(r[c], "lz4_raw", asbytes=True)) for r in rows for c in "abc")
    assert size < (passages.AROUND + 9) * windows
    assert {int(i) for r in rows for i in passages._unpack_ids(r["b"])} == set(ids)


def test_quality_measures_match_a_plain_count(docs, texts):
    got = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for i, t in texts:
        words = WORD.findall(t or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 200 else range(len(words))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_mixture_meets_its_weights_and_uses_every_document(docs):
    tokens = mixing.word_count()
    mixed = mixing.mix_sources(docs.where("doc_id <> 200"), tokens, most_repeats=3.0).withColumn("t", tokens)
    assert {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.where("doc_id <> 200").collect()}
    sums = {r.source: r for r in mixed.groupBy("source").agg(F.sum("t").alias("t"), F.first("weight").alias("w")).collect()}
    total = sum(r.t for r in sums.values())
    assert all(abs(r.t / total - r.w) < 0.03 for r in sums.values())
    assert mixing.repeats([1.0, 8.0], mixing.tempered([1.0, 8.0], mixing.find_exponent([1.0, 8.0], 1.0, 2.0))) <= 2.0001


def test_packing_gives_back_all_tokens(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.tokenized_pieces(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, 2, 128), 128).collect()
    ids: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.key, r.piece)):
        assert r.start * 4 == len(ids.get(r.key, b"")) and r.length * 4 == len(r.ids)
        ids[r.key] = ids.get(r.key, b"") + r.ids
    for i, t in texts:
        if i is not None:
            expected = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
            assert ids[i] == b"".join(x.to_bytes(4, "little") for x in expected)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 128
    first_fit: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        fits = next((i for i, used in enumerate(first_fit) if used + length <= 128), None)
        if fits is None:
            first_fit.append(length)
        else:
            first_fit[fits] += length
    assert len({r.sequence_id for r in rows}) <= len(first_fit)


def test_added_tokens_in_a_text_have_their_own_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts that hold the end marker in various places.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\nb", "<|endoftext", "x<|endoftext|>y "]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.key: r.ids for r in packing.tokenized_pieces(table, path, 2, 128).collect()}
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert got[i] == b"".join(x.to_bytes(4, "little") for x in expected)


def test_language_is_learned_and_odd_texts_stay_undetermined(spark):
    rng = random.Random(3)
    words = {"aa": ["bano", "lipa", "noro"], "bb": ["schtrk", "wulfz", "grmpf"]}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k) for i in range(120) for k in [rng.choice("ab") * 2]]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(labelled.where("doc_id < 80"))
    got = {r.doc_id: r.lang_pred for r in language_id.predict(labelled.where("doc_id >= 80"), model).collect()}
    assert sum(got[i] == k for i, _, k in rows[80:]) >= 38
    odd = spark.createDataFrame([(1, None, None), (2, "", None), (3, "12 !?", None)], labelled.schema)
    assert {(r.lang_pred, r.score) for r in language_id.predict(odd, model).collect()} == {("und", 0.0)}
    assert language_id.predict(odd, language_id.train(odd)).count() == 3


def test_a_language_of_one_repeated_text_is_learned(spark):
    rng = random.Random(8)
    only = " ".join(rng.choices(["bano", "lipa", "noro"], k=12))
    rows = [(only, "aa")] * 4000 + [(" ".join(rng.choices(["schtrk", "wulfz", "grmpf"], k=12)), "bb") for _ in range(300)]
    table = spark.createDataFrame(rows, "text string, lang string")
    once = table.distinct().withColumn("doc_id", F.xxhash64("text"))
    labels = {r.doc_id: r.lang for r in once.collect()}
    assert {r.doc_id: r.lang_pred for r in language_id.predict(once, language_id.train(table)).collect()} == labels


def test_workers_need_no_copy_of_the_package():
    """What is sent to the workers names no module of this package that they would have to import."""
    from pyspark import cloudpickle

    from mercato.llm import infilling, near_search, whitening
    from mercato.workers import ship_with_tasks
    ship_with_tasks()
    tasks = [passages._scatter(6, 16, 40.0), passages._meet(40.0, 40, 29), passages._verify(50, 0.75), passages._shrink, ngram_join._describe, ngram_join._scatter(6),
             infilling._write_out(True), near_search._encode, whitening._add_up]
    script = "import pickle, sys; sys.modules['mercato'] = None; [pickle.loads(x) for x in pickle.load(sys.stdin.buffer)]"
    sent = pickle.dumps([cloudpickle.dumps(t) for t in tasks])
    done = subprocess.run([sys.executable, "-c", script], input=sent, capture_output=True)
    assert done.returncode == 0, done.stderr.decode()


def test_new_shard_takes_rows_only_into_itself(docs):
    rows = sharding.place(docs, "doc_id", sharding.even_tree(5))
    grown = sharding.place(rows.withColumn("was", F.col("shard")), "doc_id", sharding.with_new_shard(sharding.even_tree(5), 5))
    assert grown.where("shard <> was AND shard <> 5").count() == 0 and grown.where("shard = 5").count() > 0
    slots: dict[int, list[int]] = {}
    for r in sharding.number_slots(rows, "doc_id").collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_weights_move_rows_only_in_the_subtrees_that_hold_them(spark):
    def placed(weights):
        tree = {"a": {"x": {0: 1.0, 1: 1.0}, "y": {2: 2.0}}, "b": {"x": dict(zip((3, 4), weights)), "y": {5: 1.0, 6: 1.0}}}
        return [r.shard for r in sharding.place(spark.range(20000), "id", tree).orderBy("id").collect()]

    before, shifted, heavier = placed((1.0, 1.0)), placed((0.5, 1.5)), placed((1.0, 3.0))
    shares = [before.count(shard) / 20000 for shard in range(7)]
    assert all(abs(share - w / 8) < 0.015 for share, w in zip(shares, (1, 1, 2, 1, 1, 1, 1)))
    # The rack weighs the same as before, so only its own rows are dealt anew.
    assert {(a, b) for a, b in zip(before, shifted) if a != b} == {(3, 4)}
    # Rows come into the heavier region, and inside it into the heavier rack; all others stay.
    moved = {(a, b) for a, b in zip(before, heavier) if a != b}
    assert moved and all(b in (3, 4) or a < 3 <= b for a, b in moved)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id = -1")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert ngram_join.similar_texts(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert mixing.mix_sources(none, mixing.word_count()).count() == 0
    assert quality_rules.apply_rules(none).count() == 0
    assert packing.pack(packing.tokenized_pieces(none, path, 2, 64), 64).count() == 0
    assert sharding.number_slots(sharding.place(none, "doc_id", sharding.even_tree(3)), "doc_id").count() == 0
