"""Jobs whose results have no single SQL statement, checked through the laws
that tie them to other, SQL-checked results on the tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import embedding
from mercato.plans import jobs, reporting, search as search_jobs
from mercato.plans.inputs import Inputs
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


CLEAN = {
    "categories": reporting.clean_categories, "suppliers": reporting.clean_suppliers,
    "products": reporting.clean_products, "customers": reporting.clean_customers,
    "orders": reporting.clean_orders, "order_items": reporting.clean_order_items,
    "reviews": reporting.clean_reviews,
}


def test_load_accounts_for_every_staged_row(spark, odd):
    counts = {r.table_name: r for r in jobs.load_core_tables(spark, odd).collect()}
    raw = Inputs(spark, odd).feeds()
    assert set(counts) == set(CLEAN)
    for table, clean in CLEAN.items():
        r = counts[table]
        assert r.staged_rows == r.accepted_rows + r.rejected_rows, table
        assert r.accepted_rows == clean(spark, odd).count(), table
        feed = next(df for name, df in raw.items() if name.endswith(table))
        assert r.staged_rows == feed.count(), table


def test_embedding_is_deterministic_and_unit_length(spark):
    # Made-up texts, including a blank one and a repeat.
    texts = spark.createDataFrame(
        [("product", 1, "Red cotton shirt"), ("product", 2, "Red cotton shirt"),
         ("review", 3, "Great value, would buy again"), ("customer", 4, ""), ("review", 5, None)],
        "entity string, entity_id long, embed_text string")
    rows = {r.entity_id: r for r in embedding.embed(texts).collect()}
    assert rows[1].embedding == rows[2].embedding
    for i in (1, 3):
        v = np.array(rows[i].embedding)
        assert rows[i].error is None and abs(np.linalg.norm(v) - 1.0) < 1e-6
    assert rows[1].embedding != rows[3].embedding
    for i in (4, 5):  # nothing to encode: no vector, and the row says why
        assert rows[i].embedding is None and rows[i].error


def test_coverage_counts_entities_with_vectors_whether_or_not_they_have_texts(spark, odd):
    i = Inputs(spark, odd)
    vectors = [r for r in i.raw("search_vectors").collect() if r.embedding is not None]
    tables = {"product": ("products", "product_id"), "review": ("reviews", "review_id"), "customer": ("customers", "customer_id")}
    texts = {"product": search_jobs.product_embedding_text, "review": search_jobs.review_embedding_text,
             "customer": search_jobs.customer_profile_text}
    cover = {r.entity: r for r in search_jobs.embedding_coverage(spark, odd).collect()}
    for entity, (table, key) in tables.items():
        ids = {r[key] for r in i.core(table).collect()}
        sizes = [len(r.embedding) for r in vectors if r.entity == entity]
        assert tuple(cover[entity])[1:] == (
            texts[entity](spark, odd).count(),
            len(ids & {r.entity_id for r in vectors if r.entity == entity}), min(sizes), max(sizes))
    assert len(cover) == 3


def test_reshaped_products_keep_every_row(spark, odd):
    reshaped = jobs.table_reshape(spark, odd)
    products = reporting.clean_products(spark, odd)
    assert rows_of(reshaped.select(*products.columns)) == rows_of(products)
    assert reshaped.where(F.col("current_rating").isNotNull()
                          | F.col("product_embedding").isNotNull()).count() == 0
