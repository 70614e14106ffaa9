"""What customers bought: results on made-up rows, and how often order lines travel."""

from __future__ import annotations

import re

import pytest

from mercato.operators import reports


@pytest.fixture
def shop(spark):
    """Made-up rows: two categories of one name, an item without an order and one without a product."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield {
        "customers": spark.createDataFrame([(1,), (2,)], "customer_id long"),
        "orders": spark.createDataFrame(
            [(10, 1, "2024-01-01"), (11, 1, "2024-02-01"), (12, 2, None), (13, 3, "2024-01-01")],
            "order_id long, customer_id long, order_date string"),
        "items": spark.createDataFrame(
            [(100, 10, 5), (101, 10, 6), (102, 11, 7), (103, 12, 5), (104, 13, 5), (105, 99, 5), (106, 12, 99)],
            "order_item_id long, order_id long, product_id long"),
        "products": spark.createDataFrame(
            [(5, "pen", 1), (6, "ink", 2), (7, "ball", 3)], "product_id long, product_name string, category_id long"),
        "categories": spark.createDataFrame(
            [(1, "Office"), (2, "Office"), (3, "Games")], "category_id long, category_name string"),
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_lines_travel_only_to_their_products_and_orders(shop):
    found = reports.customer_categories(shop["orders"], shop["items"], shop["products"], shop["categories"])
    assert sorted(map(tuple, found.collect())) == [(1, "Games, Office"), (2, "Office"), (3, "Office")]
    # Nothing but a join deals lines out by order or product.
    assert not re.search(r"hashpartitioning\(order_id#\d+L?, \w+_", _plan(found))


def test_only_lines_of_the_customers_asked_for_get_their_product_names(shop):
    found = reports.customer_recent_purchases(
        shop["customers"].where("customer_id = 1"), shop["orders"], shop["items"], shop["products"])
    assert sorted(map(tuple, found.collect())) == [(1, 1, 102, "ball"), (1, 2, 101, "ink"), (1, 3, 100, "pen")]
    joins = re.findall(r"SortMergeJoin \[(\w+)#", _plan(found))
    assert joins[:3] == ["product_id", "order_id", "customer_id"]
