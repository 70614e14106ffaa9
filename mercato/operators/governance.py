"""Governance datasets: masked customers, lineage, quality issues, a summary and
an access audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.ordering import number_rows
from mercato.functions.text import trim_text
from mercato.operators.cleaning import SPECS, TABLE_ORDER, accepted_rows, with_core_sql
from mercato.schemas import CORE_NAME
from mercato.sources.feeds import POSITION

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
PLACEHOLDER_EMAIL = "unknown@example.com"

# An email is well formed when it has exactly one '@', text before it, a '.'
# with text on both sides after it, and no whitespace anywhere.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def mask_customers(customers: DataFrame, phone: str | None = None) -> DataFrame:
    """Customers with email, phone and address masked; names stay in clear."""
    phone_col = F.col(phone) if phone else F.lit(None).cast("string")
    return customers.select(
        "customer_id", "first_name", "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.concat(F.substring("email", 1, 3), F.lit("***@***.com")).alias("email"),
        F.when(phone_col.isNotNull(), F.concat(F.lit("***-***-"), F.right(phone_col, F.lit(4))))
        .alias("phone_number"),
        F.lit("*** Masked Address ***").alias("address"),
        "registration_date",
    )


def lineage_records(counts: DataFrame, as_of: dt.datetime, source_system: str | None = None,
                    status: str = "Success") -> DataFrame:
    """Lineage rows from (batch_id, source_system, target_system, records_moved)."""
    cols = counts.columns
    out = counts
    if "source_system" not in cols:
        out = out.withColumn("source_system", F.lit(source_system))
    if "status" not in cols:
        out = out.withColumn("status", F.lit(status))
    return out.select(
        F.col("batch_id").cast("long"), "source_system", "target_system",
        F.col("records_moved").cast("long"), "status",
        F.lit(as_of).cast("timestamp").alias("transfer_date"),
    )


def core_counts(cores: dict[str, DataFrame]) -> DataFrame:
    """(batch_id, source_system, target_system, records_moved) for the seven core tables."""
    parts = []
    for batch_id, table in enumerate(TABLE_ORDER, start=1):
        parts.append(cores[table].agg(F.count(F.lit(1)).alias("records_moved")).select(
            F.lit(batch_id).alias("batch_id"), F.lit(SPECS[table].feed).alias("source_system"),
            F.lit(table).alias("target_system"), "records_moved",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lineage_log(cores: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return lineage_records(core_counts(cores), as_of)


def email_issues(feeds: dict[str, DataFrame]) -> DataFrame:
    """missing_email and invalid_email issues of accepted customers and suppliers."""
    parts = []
    for table, column in (("customers", "email"), ("suppliers", "contact_email")):
        spec = SPECS[table]
        raw = feeds[spec.feed].select(spec.key, POSITION, F.col(column).alias("_raw"))
        kept = accepted_rows(feeds[spec.feed], spec).select(spec.key, POSITION, column)
        joined = kept.join(raw, [spec.key, POSITION])
        sent = trim_text(F.col("_raw"))
        missing = sent.isNull() | (sent == "")
        issue = (
            F.when(missing, F.lit("missing_email"))
            .when(~F.lower(F.col(column)).rlike(EMAIL_PATTERN), F.lit("invalid_email"))
        )
        parts.append(joined.select(
            F.lit(table).alias("table_name"), issue.alias("issue_type"),
            F.col(spec.key).alias("record_id"),
        ).where(F.col("issue_type").isNotNull()))
    return parts[0].unionByName(parts[1])


def quality_log(constraints: DataFrame, feeds: dict[str, DataFrame],
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One open issue per constraint breach and per missing or malformed email."""
    issues = constraints.select(
        "table_name", F.col("rule").alias("issue_type"), "record_id"
    ).unionByName(email_issues(feeds))
    numbered = number_rows(
        issues,
        [F.col("table_name").asc(), F.col("issue_type").asc(), F.col("record_id").asc_nulls_first()],
        "log_id",
    )
    return numbered.select(
        "log_id", "table_name", "issue_type", "record_id",
        F.lit(as_of).cast("timestamp").alias("detected_at"), F.lit("Open").alias("status"),
    )


def governance_summary(lineage: DataFrame, quality: DataFrame, customers: DataFrame) -> DataFrame:
    """One row built from three one-row aggregates joined as scalar subqueries."""
    open_issues = quality.where(F.col("status") == "Open").agg(F.count(F.lit(1)))
    last_issue = quality.agg(F.max("detected_at"))
    distinct_customers = customers.agg(F.count_distinct("customer_id"))
    return lineage.agg(
        F.count(F.lit(1)).alias("lineage_records"),
        F.max("transfer_date").alias("last_transfer"),
    ).select(
        "lineage_records",
        open_issues.scalar().alias("open_issues"),
        distinct_customers.scalar().alias("distinct_customers"),
        "last_transfer",
        last_issue.scalar().alias("last_issue"),
    )


def access_audit(access_log: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Query and Connect events in the day up to as_of (default: the latest event), newest first."""
    upper = F.lit(as_of).cast("timestamp") if as_of else access_log.agg(F.max("event_time")).scalar()
    lower = upper - F.expr("INTERVAL 1 DAY")
    return (
        access_log.where(
            F.col("command_type").isin("Query", "Connect")
            & (F.col("event_time") > lower) & (F.col("event_time") <= upper)
        )
        .select(F.col("event_time").alias("timestamp"), F.col("user_host").alias("user_and_host"),
                F.col("command_type").alias("action"), F.col("argument").alias("query_executed"))
        .orderBy(F.desc("timestamp"))
    )


# Expected-result SQL (DuckDB).
MASK_CUSTOMERS_SQL = with_core_sql("""
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       substring(email, 1, 3) || '***@***.com' AS email, CAST(NULL AS VARCHAR) AS phone_number,
       '*** Masked Address ***' AS address, registration_date
FROM customers""", ("customers",))

LINEAGE_LOG_SQL = with_core_sql("""
SELECT * FROM (VALUES
  (1, 'shop_categories', 'categories'), (2, 'shop_suppliers', 'suppliers'),
  (3, 'shop_products', 'products'), (4, 'shop_customers', 'customers'),
  (5, 'shop_orders', 'orders'), (6, 'shop_order_items', 'order_items'),
  (7, 'shop_reviews', 'reviews')) v(batch_id, source_system, target_system)
""".replace("SELECT * FROM", "SELECT CAST(batch_id AS BIGINT) AS batch_id, source_system, target_system, "
            "CASE target_system WHEN 'categories' THEN (SELECT count(*) FROM categories) "
            "WHEN 'suppliers' THEN (SELECT count(*) FROM suppliers) "
            "WHEN 'products' THEN (SELECT count(*) FROM products) "
            "WHEN 'customers' THEN (SELECT count(*) FROM customers) "
            "WHEN 'orders' THEN (SELECT count(*) FROM orders) "
            "WHEN 'order_items' THEN (SELECT count(*) FROM order_items) "
            "ELSE (SELECT count(*) FROM reviews) END AS records_moved, 'Success' AS status, "
            "TIMESTAMP '2025-07-01 00:00:00' AS transfer_date FROM", 1))

ACCESS_AUDIT_SQL = """
SELECT CAST(event_time AS TIMESTAMP) AS timestamp, user_host AS user_and_host,
       command_type AS action, argument AS query_executed
FROM access_log
WHERE command_type IN ('Query', 'Connect')
  AND event_time > (SELECT max(event_time) FROM access_log) - INTERVAL 1 DAY
  AND event_time <= (SELECT max(event_time) FROM access_log)"""

_CORE_TABLE_NAMES = tuple(CORE_NAME.values())
