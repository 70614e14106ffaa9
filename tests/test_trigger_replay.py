"""Derived-value upkeep checked against a plain Python replay of the change log.

The change images are parsed by the library (the parsing is checked against SQL
elsewhere); the replay then applies the rules one change at a time, with
Decimal arithmetic, on the tables with odd rows.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from mercato.operators import maintenance
from mercato.operators.changes import changes
from mercato.plans import reporting
from mercato.plans.inputs import Inputs

CENT = Decimal("0.01")


@pytest.fixture(scope="module")
def odd_state(spark, data_dir):
    root = f"{data_dir}/odd"
    i = Inputs(spark, root)
    orders = reporting.clean_orders(spark, root)
    items = reporting.clean_order_items(spark, root)
    reviews = reporting.clean_reviews(spark, root)
    log = i.raw("change_log")
    return dict(
        orders=orders, items=items, reviews=reviews, log=log,
        order_rows=orders.collect(), item_rows=items.collect(), review_rows=reviews.collect(),
        item_changes=changes(log, "order_items").collect(),
        review_changes=changes(log, "reviews").collect(),
    )


def _amount(image) -> Decimal | None:
    if image is None or image.order_id is None or image.quantity is None or image.price is None:
        return None
    return Decimal(image.quantity) * image.price


def _start_totals(state) -> dict[int, Decimal]:
    totals = {o.order_id: Decimal(0) for o in state["order_rows"]}
    for it in state["item_rows"]:
        a = _amount(it)
        if it.order_id in totals and a is not None:
            totals[it.order_id] += a
    return totals


def test_update_totals_match_replay(odd_state):
    start = _start_totals(odd_state)
    legacy, exact, touched = defaultdict(Decimal), defaultdict(Decimal), set()
    for ch in odd_state["item_changes"]:
        if ch.op != "U":
            continue
        b, a = ch.before, ch.after
        if (b is not None and a is not None and b.quantity is not None and a.quantity is not None
                and a.price is not None and a.order_id is not None and a.quantity != b.quantity):
            legacy[a.order_id] += Decimal(a.quantity - b.quantity) * a.price
            touched.add(a.order_id)
        if _amount(b) is not None:
            exact[b.order_id] -= _amount(b)
            touched.add(b.order_id)
        if _amount(a) is not None:
            exact[a.order_id] += _amount(a)
            touched.add(a.order_id)
    expected = sorted((o, start[o] + legacy[o], start[o] + exact[o]) for o in touched if o in start)
    got = maintenance.order_totals_on_update(odd_state["orders"], odd_state["items"], odd_state["log"])
    assert sorted((r.order_id, r.new_total, r.exact_total) for r in got.collect()) == expected
    assert any(n != e for _, n, e in expected)  # the two rules really differ on these rows


def test_quantity_requests_match_replay(odd_state):
    start = _start_totals(odd_state)
    items = {it.order_item_id: it for it in odd_state["item_rows"]}
    requests = sorted(
        (ch for ch in odd_state["item_changes"]
         if ch.op == "U" and ch.after is not None and ch.after.quantity is not None
         and ch.row_key in items),
        key=lambda ch: ch.seq)
    current = {}
    running = dict(start)
    expected = []
    for ch in requests:
        it = items[ch.row_key]
        before = current.get(it.order_item_id, it.quantity)
        change = Decimal(ch.after.quantity - before) * it.price
        current[it.order_item_id] = ch.after.quantity
        if it.order_id not in running:
            expected.append((ch.seq, it.order_item_id, it.order_id, None, None, change))
            continue
        previous = running[it.order_id]
        running[it.order_id] = previous + change
        expected.append((ch.seq, it.order_item_id, it.order_id, previous, previous + change, change))
    got = maintenance.update_item_quantity(odd_state["orders"], odd_state["items"], odd_state["log"])
    actual = sorted((r.seq, r.order_item_id, r.order_id, r.previous_order_total, r.new_order_total,
                     r.amount_changed) for r in got.collect())
    assert actual == sorted(expected)
    assert any(previous is None for *_, previous, _, _ in expected)

    customer = {o.order_id: o.customer_id for o in odd_state["order_rows"]}
    sheet = maintenance.order_balance_sheet(odd_state["orders"], odd_state["items"], odd_state["log"])
    assert sorted((r.log_id, r.order_id, r.customer_id, r.previous_total, r.new_total, r.balance_change)
                  for r in sheet.collect()) == sorted(
        (seq, order, customer.get(order), prev, new, None if new is None else change)
        for seq, _, order, prev, new, change in expected)


def _mean(values: list[int]) -> Decimal | None:
    if not values:
        return None
    m = (Decimal(sum(values)) / Decimal(len(values))).quantize(CENT, rounding=ROUND_HALF_UP)
    return m if m < 10 else None


def test_ratings_after_review_changes_match_replay(odd_state):
    rows = {r.review_id: (r.product_id, r.rating) for r in odd_state["review_rows"]}
    latest = {}
    for ch in odd_state["review_changes"]:
        if ch.row_key not in latest or ch.seq > latest[ch.row_key].seq:
            latest[ch.row_key] = ch
    for key, ch in latest.items():
        if ch.op == "D":
            rows.pop(key, None)
        else:
            rows[key] = (None, None) if ch.after is None else (ch.after.product_id, ch.after.rating)
    ratings = defaultdict(list)
    for product, rating in rows.values():
        if rating is not None:
            ratings[product].append(rating)
    touched = {img.product_id for ch in odd_state["review_changes"] for img in (ch.before, ch.after)
               if img is not None and img.product_id is not None}
    expected = sorted((p, _mean(ratings.get(p, []))) for p in touched)
    got = maintenance.product_ratings_on_change(odd_state["reviews"], odd_state["log"])
    assert sorted((r.product_id, r.current_rating) for r in got.collect()) == expected


def test_inserted_products_start_at_company_mean(odd_state):
    ratings = [r.rating for r in odd_state["review_rows"] if r.rating is not None and 1 <= r.rating <= 5]
    mean = _mean(ratings)
    inserted = {ch.row_key for ch in changes(odd_state["log"], "products").collect() if ch.op == "I"}
    got = maintenance.default_product_rating(odd_state["log"], odd_state["reviews"])
    assert sorted((r.product_id, r.current_rating) for r in got.collect()) == \
        sorted((p, mean) for p in inserted)
    assert inserted and mean is not None
