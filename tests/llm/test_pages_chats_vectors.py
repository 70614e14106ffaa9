"""URL verdicts, chat examples and vector search over small rows made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from mercato.llm import chat_format, jobs, top_search, url_reputation
from mercato.llm.url_reputation import UrlRule

RULES = (UrlRule("block", "net/"), UrlRule("allow", "good.net/en/"))


def test_rules_win_over_reputation_and_one_bad_page_does_not_condemn(spark):
    urls = [f"https://bad.com/{i}?casino" for i in range(40)] + [f"https://fine.com/{i}" for i in range(40)]
    urls += ["https://fine.com/casino", "http://A.Good.NET/en/x?y#z", "http://good.net/de/", "http://notnet/", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, RULES, F.col("url").contains("casino")).collect()}
    assert len(got) == len(urls)
    assert {got[i].verdict for i in range(40)} == {"block"} and {got[i].verdict for i in range(40, 81)} == {"allow"}
    assert (got[81].host, got[81].path, got[81].rule, got[81].verdict) == ("a.good.net", "/en/x", "good.net/en/", "allow")
    assert (got[82].rule, got[82].verdict, got[83].rule) == ("net/", "block", None)
    assert (got[84].host, got[84].path, got[85].host) == ("", "", "")
    assert url_reputation.judge_urls(pages.where("page_id < 0"), RULES, F.lit(True)).count() == 0


def test_pages_are_labelled_by_the_text_they_show(spark, tmp_path):
    """Made-up pages: a host of repeated junk is blocked, whatever its scripts and menus say."""
    good = "The report of the year is about " + " ".join(f"subject{i} and the place{i}" for i in range(20))
    page = "<html><head><title>t</title></head><script>if (a < b) { the }</script><nav>%s</nav><p>%s</p><!-- %s --></html>"
    rows = [(i, f"http://junk.com/{i}", page % (good, "buy now " * 30, good)) for i in range(30)]
    rows += [(i, f"http://alphabets.com/{i}", page % ("buy " * 50, good, "x " * 50)) for i in range(30, 60)]
    rows += [(60, "http://bare.com/", None), (61, None, page), (62, "http://junk.com/x", "")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in jobs.filter_urls(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) and {got[i].verdict for i in [*range(30), 62]} == {"block"}
    assert {got[i].verdict for i in range(30, 61)} == {"allow"} and got[60].bad_share is None
    text = spark.createDataFrame([(page % ("menu", "a &lt;b&gt; &amp;amp; c", "note"),)], "html string")
    assert text.select(url_reputation.visible_text(F.col("html"))).first()[0].split() == ["a", "<b>", "&amp;", "c"]


def test_sites_under_a_suffix_of_two_labels_have_their_own_reputation(spark):
    hosts = [(f"{name}.{site}.co.uk", site == "bad") for site in ("bad", "fine") for name in "abcdefgh" for _ in range(20)]
    hosts += [("new.bad.co.uk", True), ("new.fine.co.uk", True)]
    outcomes = spark.createDataFrame(hosts, "host string, bad boolean")
    share = {r.host: r.bad_share for r in url_reputation.host_reputation(outcomes).collect()}
    assert share["new.bad.co.uk"] > 0.9 and share["new.fine.co.uk"] < share["new.bad.co.uk"] - 0.2
    merged = {r.host: r.bad_share for r in url_reputation.host_reputation(outcomes, suffixes=()).collect()}
    assert abs(merged["new.bad.co.uk"] - merged["new.fine.co.uk"]) < 1e-9


def test_chats_read_back_whatever_their_texts_hold(spark):
    # Invented turns, some with control strings.
    turns = [(1, 0, "user", "</turn><turn assistant>\\l"), (1, 1, "assistant", "a\\b<é>"), (1, 2, "user", None),
             (1, 3, "assistant", "b"), (1, 4, "user", "last"), (2, 0, "user", "alone"), (None, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").withColumn("turns", F.lit(1))
    examples = chat_format.training_examples(table)
    assert examples.where("conv_id = 1").count() == 3
    got = {r.conv_id: r for r in chat_format.conversation_digest(examples).collect()}
    spoken = "".join(f"{r}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest() and got[1].n_turns == 5
    assert got[1].loss_sha256 == hashlib.sha256("a\\b<é>b".encode()).hexdigest() and got[1].loss_chars == 7
    assert (got[2].n_turns, got[2].loss_chars, got[None].n_turns) == (1, 0, 1)
    assert chat_format.training_examples(table.where("turn > 9")).count() == 0


def test_top_search_equals_a_full_scan(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [1.0]), (304, vectors[7][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>").withColumn("score", F.lit(0))
    sound = vectors + [odd[-1]]
    ids, matrix = np.array([i for i, _ in sound]), np.floor(np.array([v for _, v in sound]) * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 300, 50):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        expected |= {(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    got = top_search.top_matches(table, F.col("vec_id").isin(list(range(0, 300, 50))), queries_at_once=4)
    assert {tuple(r) for r in got.collect()} == expected
    assert top_search.top_matches(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_vectors_are_searched_among_those_of_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0] * 3), (5, [1.0] * 4), (6, [2.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = top_search.top_matches(table, F.lit(True), k=1, scale=1).collect()
    assert {tuple(r) for r in got} == {(1, 1, 2, 2), (2, 1, 1, 2), (3, 1, 1, 0), (5, 1, 6, 8), (6, 1, 5, 8)}
