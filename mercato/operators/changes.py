"""Row-change stream: typed images, capture for document sync, and replay.

A change_log row carries the before and after images of one row of
order_items, products, customers or reviews as JSON text (money as decimal
text, dates as text). Rows with the same seq are identical copies, so
``changes`` keeps each seq once with ``distinct()``, which Spark plans as a
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.cleaning import SPECS, with_core_sql
from mercato.schemas import CORE_SCHEMAS, SYNC_QUEUE

# JSON layout of the images: money and dates arrive as text.
_TEXT_TYPES = (T.DecimalType, T.DateType)


def image_schema(table: str) -> T.StructType:
    """Schema used to parse an image of ``table`` (money and dates as strings)."""
    fields = []
    for f in CORE_SCHEMAS[table].fields:
        dtype = T.StringType() if isinstance(f.dataType, _TEXT_TYPES) else f.dataType
        fields.append(T.StructField(f.name, dtype))
    return T.StructType(fields)


def typed_image(json_col: Column, table: str) -> Column:
    """The image as a struct of the core table's columns and types; missing fields null."""
    parsed = F.from_json(json_col, image_schema(table))
    parts = []
    for f in CORE_SCHEMAS[table].fields:
        value = parsed.getField(f.name)
        if isinstance(f.dataType, _TEXT_TYPES):
            value = value.try_cast(f.dataType)
        parts.append(value.alias(f.name))
    return F.when(json_col.isNotNull(), F.struct(*parts))


def changes(change_log: DataFrame, table: str) -> DataFrame:
    """Changes of one source table, each seq once, with typed ``before`` and ``after``."""
    return (
        change_log.where(F.col("source_table") == table)
        .distinct()
        .select(
            "seq", "ts", "op", "row_key",
            typed_image(F.col("before_json"), table).alias("before"),
            typed_image(F.col("after_json"), table).alias("after"),
            "before_json", "after_json",
        )
    )


def _differs(before: Column, after: Column) -> Column:
    """True only when both sides are non-null and unequal, as SQL's <> behaves."""
    return F.coalesce(before != after, F.lit(False))


def _captured(ch: DataFrame, watched: list[str]) -> DataFrame:
    changed = F.lit(False)
    for name in watched:
        changed = changed | _differs(F.col("before").getField(name), F.col("after").getField(name))
    return ch.where((F.col("op") == "I") | ((F.col("op") == "U") & changed))


def capture_product_changes(change_log: DataFrame) -> DataFrame:
    ch = _captured(changes(change_log, "products"), ["product_name", "price"])
    return ch.select(
        "seq", F.col("row_key").alias("product_id"),
        F.col("after.product_name").alias("product_name"),
        F.col("after.price").alias("price"),
        F.col("ts").alias("created_at"), F.lit("PENDING").alias("sync_status"),
    )


CUSTOMER_WATCHED = ["first_name", "last_name", "email", "city", "state", "zipcode"]


def capture_customer_changes(change_log: DataFrame) -> DataFrame:
    ch = _captured(changes(change_log, "customers"), CUSTOMER_WATCHED)
    return ch.select(
        "seq", F.col("row_key").alias("customer_id"),
        *[F.col("after").getField(n).alias(n) for n in CUSTOMER_WATCHED],
        F.col("ts").alias("created_at"), F.lit("PENDING").alias("sync_status"),
    )


def capture_review_changes(change_log: DataFrame) -> DataFrame:
    ch = _captured(changes(change_log, "reviews"), ["rating", "review_text", "review_date"])
    return ch.select(
        "seq", F.col("row_key").alias("review_id"),
        F.col("after.customer_id").alias("customer_id"),
        F.col("after.product_id").alias("product_id"),
        F.col("after.rating").cast("decimal(3,2)").alias("rating"),
        F.col("after.review_text").alias("review_text"),
        F.col("after.review_date").alias("review_date"),
        F.col("ts").alias("created_at"), F.lit("PENDING").alias("sync_status"),
    )


#: Queue -> the table whose changes it takes, and the columns that must differ for an update to count.
CAPTURED = {
    "product": ("products", ["product_name", "price"]),
    "customer": ("customers", CUSTOMER_WATCHED),
    "review": ("reviews", ["rating", "review_text", "review_date"]),
}


def payload(row: Column, queue: str) -> Column:
    """What an entry of ``queue`` holds of a row; null for a null row."""
    kind = SYNC_QUEUE[queue].dataType
    return F.when(row.isNotNull(), F.struct(*[row[f.name].try_cast(f.dataType).alias(f.name) for f in kind.fields]))


def queue_entries(change_log: DataFrame) -> DataFrame:
    """Sync-queue rows of every captured change, with payloads; the change's seq is the queue_id."""
    entries = None
    for queue, (table, watched) in CAPTURED.items():
        part = _captured(changes(change_log, table), watched).select(
            F.col("seq").alias("queue_id"), F.lit(queue).alias("queue_name"), F.col("row_key").alias("entity_id"),
            F.lit("PENDING").alias("sync_status"), F.col("ts").alias("created_at"),
            *[(payload(F.col("after"), queue) if q == queue else F.lit(None).cast(SYNC_QUEUE[q].dataType)).alias(q)
              for q in CAPTURED])
        entries = part if entries is None else entries.unionByName(part)
    return entries.select(*SYNC_QUEUE.fieldNames())


def pending_changes(sync_queue: DataFrame) -> DataFrame:
    """The latest PENDING entry per (queue_name, entity_id), with the entry count."""
    return (
        sync_queue.where(F.col("sync_status") == "PENDING")
        .groupBy("queue_name", "entity_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.max("queue_id").alias("last_queue_id"),
            F.max_by(F.struct("product", "customer", "review"), F.col("queue_id")).alias("_last"),
        )
        .select("queue_name", "entity_id", "entries", "last_queue_id",
                "_last.product", "_last.customer", "_last.review")
    )


REPLICATED = ["order_items", "products", "customers", "reviews"]


def latest_changes(change_log: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Per (source_table, row_key): the change with the highest seq.

    ts plays no part, so late deliveries cannot reorder changes.
    """
    tables = tables or REPLICATED
    return (
        change_log.where(F.col("source_table").isin(tables))
        .groupBy("source_table", "row_key")
        .agg(F.max_by(F.struct("seq", "op", "after_json"), F.col("seq")).alias("_last"))
        .select("source_table", "row_key", F.col("_last.seq").alias("last_seq"),
                F.col("_last.op").alias("op"), F.col("_last.after_json").alias("after_json"))
    )


def replicated_copy(change_log: DataFrame, core: DataFrame, table: str) -> DataFrame:
    """One table brought up to date from the log, in the core table's columns and types."""
    key = SPECS[table].key
    latest = latest_changes(change_log, [table]).select(
        F.col("row_key").alias(key), "op", "after_json"
    )
    columns = [f.name for f in CORE_SCHEMAS[table].fields]
    merged = core.join(latest, key, "full_outer")
    image = typed_image(F.col("after_json"), table)
    return merged.where(F.col("op").isNull() | (F.col("op") != "D")).select(
        F.col(key),
        *[F.when(F.col("op").isNull(), F.col(c)).otherwise(image.getField(c)).alias(c)
          for c in columns if c != key],
    ).select(*columns)


def reconcile(source: DataFrame, copy: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Keys missing from, extra in, or different in ``copy`` compared with ``source``."""
    s = source.select(key, F.struct(*compared).alias("_s"))
    c = copy.select(key, F.struct(*compared).alias("_c"))
    return (
        s.join(c, key, "full_outer")
        .select(
            key,
            F.when(F.col("_c").isNull(), F.lit("missing"))
            .when(F.col("_s").isNull(), F.lit("extra"))
            .when(~F.col("_s").eqNullSafe(F.col("_c")), F.lit("different"))
            .alias("status"),
        )
        .where(F.col("status").isNotNull())
    )


def reconcile_products(change_log: DataFrame, products: DataFrame) -> DataFrame:
    source = replicated_copy(change_log, products, "products")
    return reconcile(source, products, "product_id",
                     ["product_name", "price", "category_id", "supplier_id"])


# Expected-result SQL (DuckDB).
def _img(side: str, field: str, cast: str | None = None) -> str:
    expr = f"json_extract_string({side}_json, '$.{field}')"
    return f"TRY_CAST({expr} AS {cast})" if cast else expr


_DEDUP = "(SELECT DISTINCT * FROM change_log WHERE source_table = '{t}')"

CAPTURE_PRODUCT_CHANGES_SQL = f"""
SELECT seq, row_key AS product_id, {_img('after', 'product_name')} AS product_name,
       {_img('after', 'price', 'DECIMAL(10,2)')} AS price, CAST(ts AS TIMESTAMP) AS created_at,
       'PENDING' AS sync_status
FROM {_DEDUP.format(t='products')}
WHERE op = 'I' OR (op = 'U' AND (
  coalesce({_img('before', 'product_name')} <> {_img('after', 'product_name')}, false) OR
  coalesce({_img('before', 'price', 'DECIMAL(10,2)')} <> {_img('after', 'price', 'DECIMAL(10,2)')}, false)))
"""

CAPTURE_CUSTOMER_CHANGES_SQL = f"""
SELECT seq, row_key AS customer_id, {', '.join(f"{_img('after', n)} AS {n}" for n in CUSTOMER_WATCHED)},
       CAST(ts AS TIMESTAMP) AS created_at, 'PENDING' AS sync_status
FROM {_DEDUP.format(t='customers')}
WHERE op = 'I' OR (op = 'U' AND ({' OR '.join(
    f"coalesce({_img('before', n)} <> {_img('after', n)}, false)" for n in CUSTOMER_WATCHED)}))
"""

CAPTURE_REVIEW_CHANGES_SQL = f"""
SELECT seq, row_key AS review_id, {_img('after', 'customer_id', 'BIGINT')} AS customer_id,
       {_img('after', 'product_id', 'BIGINT')} AS product_id,
       CAST({_img('after', 'rating', 'INT')} AS DECIMAL(3,2)) AS rating,
       {_img('after', 'review_text')} AS review_text,
       {_img('after', 'review_date', 'DATE')} AS review_date,
       CAST(ts AS TIMESTAMP) AS created_at, 'PENDING' AS sync_status
FROM {_DEDUP.format(t='reviews')}
WHERE op = 'I' OR (op = 'U' AND (
  coalesce({_img('before', 'rating', 'INT')} <> {_img('after', 'rating', 'INT')}, false) OR
  coalesce({_img('before', 'review_text')} <> {_img('after', 'review_text')}, false) OR
  coalesce({_img('before', 'review_date', 'DATE')} <> {_img('after', 'review_date', 'DATE')}, false)))
"""

PENDING_CHANGES_SQL = """
SELECT queue_name, entity_id, count(*) AS entries, max(queue_id) AS last_queue_id,
       arg_max({'p': product, 'c': customer, 'r': review}, queue_id).p AS product,
       arg_max({'p': product, 'c': customer, 'r': review}, queue_id).c AS customer,
       arg_max({'p': product, 'c': customer, 'r': review}, queue_id).r AS review
FROM sync_queue WHERE sync_status = 'PENDING' GROUP BY 1, 2
"""

_START_KEYS = """(SELECT 'order_items' AS source_table, order_item_id AS row_key FROM order_items
  UNION ALL SELECT 'products', product_id FROM products
  UNION ALL SELECT 'customers', customer_id FROM customers
  UNION ALL SELECT 'reviews', review_id FROM reviews)"""

_LATEST = """(SELECT source_table, row_key, max(seq) AS last_seq,
    arg_max({'op': op, 'j': after_json}, seq).op AS op,
    arg_max({'op': op, 'j': after_json}, seq).j AS after_json FROM change_log
  WHERE source_table IN ('order_items', 'products', 'customers', 'reviews') GROUP BY 1, 2)"""

APPLY_CHANGE_LOG_SQL = with_core_sql(f"""
SELECT coalesce(s.source_table, l.source_table) AS source_table,
       coalesce(s.row_key, l.row_key) AS row_key, l.last_seq, l.after_json
FROM {_START_KEYS} s FULL OUTER JOIN {_LATEST} l
  ON s.source_table = l.source_table AND s.row_key = l.row_key
WHERE l.op IS NULL OR l.op <> 'D'
""", ("categories", "suppliers", "products", "customers", "orders", "order_items", "reviews"))

RECONCILE_TABLES_SQL = with_core_sql(f"""
WITH latest AS (SELECT row_key AS product_id, arg_max({{'op': op, 'j': after_json}}, seq).op AS op,
                       arg_max({{'op': op, 'j': after_json}}, seq).j AS j
                FROM change_log WHERE source_table = 'products' GROUP BY 1),
src AS (
  SELECT coalesce(p.product_id, l.product_id) AS product_id,
    CASE WHEN l.op IS NULL THEN p.product_name ELSE json_extract_string(l.j, '$.product_name') END AS product_name,
    CASE WHEN l.op IS NULL THEN p.price ELSE TRY_CAST(json_extract_string(l.j, '$.price') AS DECIMAL(10,2)) END AS price,
    CASE WHEN l.op IS NULL THEN p.category_id ELSE TRY_CAST(json_extract_string(l.j, '$.category_id') AS BIGINT) END AS category_id,
    CASE WHEN l.op IS NULL THEN p.supplier_id ELSE TRY_CAST(json_extract_string(l.j, '$.supplier_id') AS BIGINT) END AS supplier_id
  FROM products p FULL OUTER JOIN latest l ON p.product_id = l.product_id
  WHERE l.op IS NULL OR l.op <> 'D')
SELECT coalesce(s.product_id, c.product_id) AS product_id,
  CASE WHEN c.product_id IS NULL THEN 'missing' WHEN s.product_id IS NULL THEN 'extra'
       ELSE 'different' END AS status
FROM src s FULL OUTER JOIN products c ON s.product_id = c.product_id
WHERE s.product_id IS NULL OR c.product_id IS NULL OR
  (s.product_name, s.price, s.category_id, s.supplier_id) IS DISTINCT FROM
  (c.product_name, c.price, c.category_id, c.supplier_id)
""", ("products",))
