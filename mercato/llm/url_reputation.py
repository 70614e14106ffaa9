"""URL filters: fixed rules, and an empirical-Bayes reputation of hosts for all other pages.

Labelled outcomes (good or bad page) are counted per host. A host's share of bad pages is shrunk
towards that of its registered domain, the domain's towards its suffix, and the suffix's towards all
pages, each through a beta prior whose strength is fitted to how much the children of that level
differ. A host is blocked when even the lower bound of its posterior share of bad pages is too high, so a
few bad pages do not condemn a host and a clean neighbourhood speaks for it.

Counts are summed before any shuffle, so a host with a third of all pages costs one row per task.
Defined results for odd rows: a null url or one without ``://`` has an empty host and path, is judged
by the reputation of the empty host, and matches no rule; pages without an outcome count for nothing;
repeated rows are judged alike; an empty table stays empty; only the key is carried along.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Common suffixes of several labels under which anyone may register a name; all others count as one label.
SUFFIXES = tuple(
    f"{name}.{country}" for country, names in {
        "ar": "com net org gob edu", "au": "com net org edu gov id asn", "br": "com net org gov edu", "cn": "com net org gov edu ac",
        "hk": "com net org edu gov", "id": "co or ac go web sch", "il": "co org ac gov net", "in": "co net org ac gov edu firm gen ind",
        "jp": "co ne or ac go ed gr ad lg", "kr": "co ne or ac go re pe", "mx": "com net org gob edu", "my": "com net org edu gov",
        "nz": "co net org ac govt school geek", "ph": "com net org edu gov", "pl": "com net org edu gov", "sg": "com net org edu gov",
        "th": "co or ac go in", "tr": "com net org edu gov", "tw": "com net org edu gov", "ua": "com net org edu gov",
        "uk": "co org ac gov me ltd plc net sch nhs police", "vn": "com net org edu gov", "za": "co org ac gov net web",
    }.items() for name in names.split())


class UrlRule(NamedTuple):
    """``name`` is host/path: it fits the host with its subdomains and every path that starts so."""

    action: str
    name: str


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def visible_text(html: Column) -> Column:
    """What a page shows of its own: no scripts, styles, menus, comments or tags; blocks stand on lines of their own."""
    rest = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|nav|head)\b.*?</\1\s*>", " ")
    rest = F.regexp_replace(rest, r"(?i)</?(?:p|div|li|br|tr|h[1-6]|article|section)\b[^>]*>", "\n")
    rest = F.regexp_replace(rest, r"</?[A-Za-z][^>]*>", "")
    for entity, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        rest = F.replace(rest, F.lit(entity), F.lit(sign))
    return rest


def matching_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of action and name; null where none does."""
    found = F.lit(None).cast("struct<action:string,name:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        where, _, under = rule.name.partition("/")
        fits = ((host == where) | host.endswith("." + where)) & path.startswith("/" + under)
        found = F.when(fits, F.struct(F.lit(rule.action).alias("action"), F.lit(rule.name).alias("name"))).otherwise(found)
    return found


def suffix_labels(host: Column, suffixes: tuple[str, ...]) -> Column:
    """How many labels of ``host`` its suffix has: those of the longest one in ``suffixes`` that fits, else 1."""
    found = F.lit(1)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        fits = F.substring_index(host, ".", -labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        found = F.when(fits, labels).otherwise(found)
    return found


def _last_labels(host: Column, count: Column) -> Column:
    labels = F.split(host, r"\.")
    return F.array_join(F.slice(labels, F.greatest(F.size(labels) - count, F.lit(0)) + 1, count), ".")


def _with_prior(counts: DataFrame, mean: Column) -> DataFrame:
    """``counts`` (bad, n) with the beta prior a, b around ``mean``.

    The prior's strength follows from the spread of the children's shares around their priors
    (method of moments): children that differ a lot get a weak prior.
    """
    counts = counts.withColumn("_m", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), mean)))
    rate = F.col("bad") / F.col("n")
    # Over binomial noise, the squared distance is m(1-m) * (1/n + (1 - 1/n) / (s + 1)).
    base = F.col("_m") * (1 - F.col("_m"))
    spread = counts.where("n > 1").agg(
        F.sum((rate - F.col("_m")) ** 2 - base / F.col("n")).alias("_over"),
        F.sum(base * (1 - 1 / F.col("n"))).alias("_all")).first()
    over = (spread["_over"] or 0.0) / spread["_all"] if spread["_all"] else 0.0
    strength = min(max(1 / over - 1 if over > 0 else 1000.0, 0.5), 1000.0)
    return counts.withColumns({"a": F.col("bad") + F.col("_m") * strength,
                               "b": F.col("n") - F.col("bad") + (1 - F.col("_m")) * strength}).drop("_m")


def host_reputation(outcomes: DataFrame, deviations: float = 1.64, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """host, n, bad_share (posterior mean) and bad_at_least (its lower bound).

    ``outcomes`` has host and bad (boolean, null for unlabelled pages). A registered domain is one label more
    than its suffix; ``suffixes`` lists those of several labels.
    """
    labels = suffix_labels(F.col("host"), suffixes)
    hosts = (
        outcomes.where(F.col("bad").isNotNull()).groupBy("host")
        .agg(F.sum(F.col("bad").cast("double")).alias("bad"), F.count("*").alias("n"))
        .withColumns({"domain": _last_labels(F.col("host"), labels + 1),
                      "suffix": _last_labels(F.col("host"), labels)})
    )
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    overall = (total[0] or 0.0) / total[1] if total[1] else 0.0
    posterior = F.col("a") / (F.col("a") + F.col("b"))
    summed = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    suffixes = _with_prior(hosts.groupBy("suffix").agg(*summed), F.lit(overall)).select(
        "suffix", posterior.alias("parent"))
    domains = _with_prior(hosts.groupBy("domain", "suffix").agg(*summed).join(suffixes, "suffix"), F.col("parent")) \
        .select("domain", posterior.alias("parent"))
    judged = _with_prior(hosts.join(domains, "domain"), F.col("parent"))
    size = F.col("a") + F.col("b")
    deviation = F.sqrt(F.col("a") * F.col("b") / (size * size * (size + 1)))
    return judged.select("host", "n", posterior.alias("bad_share"), (posterior - deviations * deviation).alias("bad_at_least"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], bad: Column, key: str = "page_id", url: str = "url",
               most_bad: float = 0.5, suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """key, host, path, rule, verdict (allow or block) and the host's bad_share.

    ``bad`` labels pages (null: no label). A host whose share of bad pages is above ``most_bad``
    with confidence is blocked, unless a rule fits the page.
    """
    seen = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), bad.alias("bad"))
    standing = host_reputation(seen.select("host", "bad"), suffixes=suffixes)
    return (
        seen.join(standing, "host", "left")
        .withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path")))
        .select(
            key, "host", "path", F.col("_rule.name").alias("rule"),
            F.coalesce("_rule.action", F.when(F.col("bad_at_least") > most_bad, "block").otherwise("allow")).alias("verdict"),
            "bad_share")
    )
