"""Cleaning the seven raw feeds into the core tables.

Every feed goes through the same three steps:

1. ``flag_feed``: trim text, convert values, and attach the row-level rules the
   row breaks (``invalid_id``, ``missing_value``, ``invalid_date``,
   ``invalid_rating``). A row is *eligible* when it breaks neither of the first
   two; dates and ratings that do not parse only become null.
2. ``clean_feed``: among eligible rows with the same key the first one sent
   wins (files by name, rows by position). This is a ``row_number() = 1``
   window, which Spark plans with a map-side group limit, so a key sent many
   times is cut down before the shuffle.
3. ``judge_feed`` and ``rejected_rows`` tell accepted from rejected rows in one pass;
   ``check_constraints`` counts per (table, id, rule). No step builds per-key row lists.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import normalize_date
from mercato.functions.ratings import sanitize_rating
from mercato.functions.text import email_or_placeholder, trim_text
from mercato.sources.feeds import POSITION

RULES = "_rules"
ELIGIBLE = "_eligible"
ACCEPTED = "_accepted"


def _trim(*names: str) -> Callable[[DataFrame], DataFrame]:
    def step(df: DataFrame) -> DataFrame:
        return df.withColumns({n: trim_text(n) for n in names})
    return step


def _chain(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    def step(df: DataFrame) -> DataFrame:
        for s in steps:
            df = s(df)
        return df
    return step


def _email(name: str) -> Callable[[DataFrame], DataFrame]:
    def step(df: DataFrame) -> DataFrame:
        return df.withColumn(name, email_or_placeholder(name))
    return step


def _order_dates(df: DataFrame) -> DataFrame:
    raw = trim_text("order_date")
    return (
        df.withColumn("_bad_value", (raw != F.lit("")) & normalize_date(raw).isNull())
        .withColumn("order_date", normalize_date("order_date"))
    )


def _ratings(df: DataFrame) -> DataFrame:
    raw = trim_text("rating")
    return (
        df.withColumn("_bad_value", (raw != F.lit("")) & sanitize_rating(raw).isNull())
        .withColumn("rating", sanitize_rating("rating"))
    )


@dataclass(frozen=True)
class FeedSpec:
    """How one feed becomes its core table."""

    feed: str
    table: str
    key: str
    ids: tuple[str, ...]
    required: tuple[str, ...]
    columns: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    # Rule raised by the feed's value check (dates or ratings), if it has one.
    value_rule: str | None = None
    # Foreign keys checked on accepted rows: (column, parent table, rule).
    parents: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)


SPECS: dict[str, FeedSpec] = {
    spec.table: spec
    for spec in [
        FeedSpec(
            "shop_categories", "categories", "category_id",
            ids=("category_id",), required=("category_name",),
            columns=("category_id", "category_name"),
            prepare=_trim("category_name"),
        ),
        FeedSpec(
            "shop_suppliers", "suppliers", "supplier_id",
            ids=("supplier_id",), required=("supplier_name",),
            columns=("supplier_id", "supplier_name", "contact_email"),
            prepare=_chain(_trim("supplier_name"), _email("contact_email")),
        ),
        FeedSpec(
            "shop_products", "products", "product_id",
            ids=("product_id", "category_id", "supplier_id"),
            required=("price", "product_name"),
            columns=("product_id", "product_name", "price", "category_id", "supplier_id",
                     "product_description"),
            prepare=_trim("product_name", "product_description"),
            parents=(("category_id", "categories", "orphan_category"),
                     ("supplier_id", "suppliers", "orphan_supplier")),
        ),
        FeedSpec(
            "shop_customers", "customers", "customer_id",
            ids=("customer_id",),
            required=("first_name", "last_name", "city", "state", "zipcode"),
            columns=("customer_id", "first_name", "last_name", "email", "registration_date",
                     "city", "state", "zipcode"),
            prepare=_chain(_trim("first_name", "last_name", "city", "state", "zipcode"),
                           _email("email")),
        ),
        FeedSpec(
            "shop_orders", "orders", "order_id",
            ids=("order_id", "customer_id"), required=(),
            columns=("order_id", "customer_id", "order_date", "total_amount"),
            prepare=_order_dates, value_rule="invalid_date",
            parents=(("customer_id", "customers", "orphan_customer"),),
        ),
        FeedSpec(
            "shop_order_items", "order_items", "order_item_id",
            ids=("order_item_id", "order_id", "product_id"), required=("quantity", "price"),
            columns=("order_item_id", "order_id", "product_id", "quantity", "price"),
            prepare=lambda df: df,
            parents=(("order_id", "orders", "orphan_order"),
                     ("product_id", "products", "orphan_product")),
        ),
        FeedSpec(
            "shop_reviews", "reviews", "review_id",
            ids=("review_id", "product_id", "customer_id"), required=(),
            columns=("review_id", "product_id", "customer_id", "rating", "review_text",
                     "review_date"),
            prepare=_chain(_ratings, _trim("review_text")), value_rule="invalid_rating",
            parents=(("product_id", "products", "orphan_product"),
                     ("customer_id", "customers", "orphan_customer")),
        ),
    ]
}

TABLE_ORDER = ["categories", "suppliers", "products", "customers", "orders", "order_items", "reviews"]


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def flag_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Converted columns, the load position, the row rules broken and eligibility."""
    df = spec.prepare(raw)
    bad_id = _any([F.col(c).isNull() | (F.col(c) < 0) for c in spec.ids])
    missing = _any([F.col(c).isNull() for c in spec.required])
    rules = [
        F.when(bad_id, F.lit("invalid_id")),
        F.when(missing, F.lit("missing_value")),
    ]
    if spec.value_rule:
        rules.append(F.when(F.col("_bad_value"), F.lit(spec.value_rule)))
    return df.select(
        *spec.columns,
        POSITION,
        F.array_compact(F.array(*rules)).alias(RULES),
        (~bad_id & ~missing).alias(ELIGIBLE),
    )


def first_sent(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` that come first in load order for their key."""
    w = Window.partitionBy(key).orderBy(F.col(POSITION))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def accepted_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted rows with their load position: eligible and first for their key."""
    flagged = flag_feed(raw, spec).where(F.col(ELIGIBLE))
    return first_sent(flagged, spec.key).select(*spec.columns, POSITION)


def clean_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The core table of one feed."""
    return accepted_rows(raw, spec).select(*spec.columns)


def clean_all(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Core tables by name, from raw feeds keyed by feed name."""
    return {t: clean_feed(feeds[s.feed], s) for t, s in SPECS.items()}


def judge_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every row of a feed, flagged, and whether it is accepted: eligible and first for its key.

    Rows that are not eligible are spread out, however many of them lack an id.
    """
    group = F.when(F.col(ELIGIBLE), F.col(spec.key)).otherwise(F.xxhash64(POSITION))
    order = Window.partitionBy(ELIGIBLE, group).orderBy(POSITION)
    flagged = flag_feed(raw, spec)
    return flagged.withColumn("_rank", F.row_number().over(order)).withColumn(
        ACCEPTED, F.col(ELIGIBLE) & (F.col("_rank") == 1)).drop("_rank")


def rejected_rows(judged: DataFrame, spec: FeedSpec) -> DataFrame:
    """The rows of ``judge_feed`` that are not accepted, with the rules they break."""
    rules = F.when(F.col(ELIGIBLE), F.array_append(RULES, F.lit("duplicate_key"))).otherwise(F.col(RULES))
    return judged.where(~F.col(ACCEPTED)).select(
        F.lit(spec.table).alias("table_name"),
        F.col(spec.key).alias("record_id"),
        rules.alias("rules"),
        F.to_json(F.struct(*spec.columns)).alias("row_json"),
        F.col(POSITION).alias("load_position"),
    )


def _orphans(child: DataFrame, spec: FeedSpec, cleaned: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for fk, parent, rule in spec.parents:
        parent_keys = cleaned[parent].select(F.col(SPECS[parent].key).alias(fk))
        out.append(
            child.select(spec.key, fk)
            .join(parent_keys, fk, "left_anti")
            .groupBy(F.col(spec.key).alias("record_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(spec.table).alias("table_name"), "record_id",
                    F.lit(rule).alias("rule"), "rows")
        )
    return out


def check_constraints(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, record_id, rule) with the number of feed rows breaking it."""
    cleaned = clean_all(feeds)
    parts: list[DataFrame] = []
    for table, spec in SPECS.items():
        flagged = flag_feed(feeds[spec.feed], spec)
        parts.append(
            flagged.select(F.col(spec.key).alias("record_id"), F.explode(RULES).alias("rule"))
            .groupBy("record_id", "rule")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "record_id", "rule", "rows")
        )
        parts.append(
            flagged.where(F.col(ELIGIBLE))
            .groupBy(F.col(spec.key).alias("record_id"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), "record_id",
                    F.lit("duplicate_key").alias("rule"), (F.col("n") - 1).alias("rows"))
        )
        parts.extend(_orphans(cleaned[table], spec, cleaned))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalize_dates_table(orders_raw: DataFrame) -> DataFrame:
    """Every distinct raw order date text with the date it parses to."""
    return (
        orders_raw.select(F.col("order_date").alias("raw_value")).distinct()
        .select("raw_value", normalize_date("raw_value").alias("order_date"))
    )


def sanitize_rating_table(reviews_raw: DataFrame) -> DataFrame:
    """Every distinct raw rating text with the rating it maps to."""
    return (
        reviews_raw.select(F.col("rating").alias("raw_value")).distinct()
        .select("raw_value", sanitize_rating("raw_value").alias("rating"))
    )


# Expected-result SQL (DuckDB) for the cleaned tables. Load position is the scan
# order of each single-file feed.
_WS = "' ' || chr(9) || chr(13) || chr(10)"


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _email_sql(c: str) -> str:
    return f"coalesce(nullif({_t(c)}, ''), 'unknown@example.com')"


_DATE_SQL = """
CASE
 WHEN regexp_full_match({t}, '(\\d{{1,2}})-([A-Za-z]{{3}})-(\\d{{2}})') THEN
   try_strptime(printf('%04d-%02d-%02d',
     CASE WHEN CAST(regexp_extract({t}, '-(\\d{{2}})$', 1) AS INT) >= 70 THEN 1900 ELSE 2000 END
       + CAST(regexp_extract({t}, '-(\\d{{2}})$', 1) AS INT),
     CASE lower(regexp_extract({t}, '-([A-Za-z]{{3}})-', 1))
       WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
       WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
       WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END,
     CAST(regexp_extract({t}, '^(\\d{{1,2}})', 1) AS INT)), '%Y-%m-%d')::DATE
 WHEN regexp_full_match({t}, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{2}})') THEN
   try_strptime(printf('%04d-%02d-%02d',
     CASE WHEN CAST(regexp_extract({t}, '/(\\d{{2}})$', 1) AS INT) >= 70 THEN 1900 ELSE 2000 END
       + CAST(regexp_extract({t}, '/(\\d{{2}})$', 1) AS INT),
     CAST(regexp_extract({t}, '^(\\d{{1,2}})', 1) AS INT),
     CAST(regexp_extract({t}, '^\\d{{1,2}}/(\\d{{1,2}})', 1) AS INT)), '%Y-%m-%d')::DATE
 WHEN regexp_full_match({t}, '([A-Za-z]+) (\\d{{1,2}}), (\\d{{4}})') THEN
   try_strptime(printf('%04d-%02d-%02d',
     CAST(regexp_extract({t}, '(\\d{{4}})$', 1) AS INT),
     CASE lower(regexp_extract({t}, '^([A-Za-z]+)', 1))
       WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
       WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
       WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11
       WHEN 'december' THEN 12 END,
     CAST(regexp_extract({t}, ' (\\d{{1,2}}),', 1) AS INT)), '%Y-%m-%d')::DATE
 WHEN regexp_full_match({t}, '(\\d{{1,2}})-(\\d{{1,2}})-(\\d{{4}})') THEN
   try_strptime(printf('%04d-%02d-%02d',
     CAST(regexp_extract({t}, '(\\d{{4}})$', 1) AS INT),
     CAST(regexp_extract({t}, '^(\\d{{1,2}})', 1) AS INT),
     CAST(regexp_extract({t}, '^\\d{{1,2}}-(\\d{{1,2}})', 1) AS INT)), '%Y-%m-%d')::DATE
 WHEN regexp_full_match({t}, '(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{4}})') THEN
   try_strptime(printf('%04d-%02d-%02d',
     CAST(regexp_extract({t}, '(\\d{{4}})$', 1) AS INT),
     CAST(regexp_extract({t}, '^(\\d{{1,2}})', 1) AS INT),
     CAST(regexp_extract({t}, '^\\d{{1,2}}/(\\d{{1,2}})', 1) AS INT)), '%Y-%m-%d')::DATE
 WHEN regexp_full_match({t}, '(\\d{{4}})-(\\d{{1,2}})-(\\d{{1,2}})') THEN
   try_strptime(printf('%04d-%02d-%02d',
     CAST(regexp_extract({t}, '^(\\d{{4}})', 1) AS INT),
     CAST(regexp_extract({t}, '^\\d{{4}}-(\\d{{1,2}})', 1) AS INT),
     CAST(regexp_extract({t}, '(\\d{{1,2}})$', 1) AS INT)), '%Y-%m-%d')::DATE
END"""


def date_sql(c: str) -> str:
    return _DATE_SQL.format(t=_t(c))


def rating_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({_t(c)}, '[1-5]') THEN CAST({_t(c)} AS INT) END"


def _first_sent_sql(feed: str, select: str, where: str, key: str) -> str:
    return f"""(SELECT * EXCLUDE (_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _pos) AS _rank FROM (
    SELECT {select}, _pos FROM (SELECT *, row_number() OVER () AS _pos FROM {feed}) WHERE {where}
  )) WHERE _rank = 1)"""


CLEAN_SQL = {
    "categories": _first_sent_sql(
        "shop_categories",
        f"category_id, {_t('category_name')} AS category_name",
        f"category_id >= 0 AND {_t('category_name')} IS NOT NULL", "category_id"),
    "suppliers": _first_sent_sql(
        "shop_suppliers",
        f"supplier_id, {_t('supplier_name')} AS supplier_name, "
        f"{_email_sql('contact_email')} AS contact_email",
        f"supplier_id >= 0 AND {_t('supplier_name')} IS NOT NULL", "supplier_id"),
    "products": _first_sent_sql(
        "shop_products",
        f"product_id, {_t('product_name')} AS product_name, price, category_id, supplier_id, "
        f"{_t('product_description')} AS product_description",
        f"product_id >= 0 AND category_id >= 0 AND supplier_id >= 0 AND price IS NOT NULL "
        f"AND {_t('product_name')} IS NOT NULL", "product_id"),
    "customers": _first_sent_sql(
        "shop_customers",
        f"customer_id, {_t('first_name')} AS first_name, {_t('last_name')} AS last_name, "
        f"{_email_sql('email')} AS email, registration_date, {_t('city')} AS city, "
        f"{_t('state')} AS state, {_t('zipcode')} AS zipcode",
        "customer_id >= 0 AND first_name IS NOT NULL AND last_name IS NOT NULL "
        "AND city IS NOT NULL AND state IS NOT NULL AND zipcode IS NOT NULL", "customer_id"),
    "orders": _first_sent_sql(
        "shop_orders",
        f"order_id, customer_id, {date_sql('order_date')} AS order_date, total_amount",
        "order_id >= 0 AND customer_id >= 0", "order_id"),
    "order_items": _first_sent_sql(
        "shop_order_items",
        "order_item_id, order_id, product_id, quantity, price",
        "order_item_id >= 0 AND order_id >= 0 AND product_id >= 0 AND quantity IS NOT NULL "
        "AND price IS NOT NULL", "order_item_id"),
    "reviews": _first_sent_sql(
        "shop_reviews",
        f"review_id, product_id, customer_id, {rating_sql('rating')} AS rating, "
        f"{_t('review_text')} AS review_text, review_date",
        "review_id >= 0 AND product_id >= 0 AND customer_id >= 0", "review_id"),
}


def with_core_sql(body: str, tables: tuple[str, ...] = tuple(TABLE_ORDER)) -> str:
    """Expected-result SQL: ``body`` with the named core tables as CTEs."""
    ctes = ",\n".join(f"{t} AS {CLEAN_SQL[t]}" for t in tables)
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:]}"
    return f"WITH {ctes}\n{body}"


NORMALIZE_DATES_SQL = (
    f"SELECT raw_value, {date_sql('raw_value')} AS order_date "
    "FROM (SELECT DISTINCT order_date AS raw_value FROM shop_orders)"
)
SANITIZE_RATING_SQL = (
    f"SELECT raw_value, {rating_sql('raw_value')} AS rating "
    "FROM (SELECT DISTINCT rating AS raw_value FROM shop_reviews)"
)
