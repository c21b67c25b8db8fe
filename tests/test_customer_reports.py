"""Reports on buyers, baskets, field types and load quality, against plain-Python versions."""

import datetime as dt
import itertools
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from tests_support import page_rows

from orderflow import jobs
from orderflow.operators import baskets, buyers, field_profile, pages, validation
from orderflow.plans import aged_orders
from orderflow.session import prepare


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


@pytest.fixture(scope="module")
def synced(spark, folder):
    """The tables that the whole order sync writes."""
    out = jobs._run_sync(spark, folder, jobs.AS_OF)
    return [spark.read.parquet(p).collect() for p in (out.orders, out.order_items, out.sellers)]


def rows_by(df, keys):
    """The rows as {key: other values}; fails if a key repeats."""
    rows = df.collect()
    values = [c for c in df.columns if c not in keys]
    out = {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in rows}
    assert len(out) == len(rows)
    return out


def retention(orders):
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    weeks = defaultdict(list)
    for o in orders:
        if o["status"] == "paid" and o["buyer_id"] is not None:
            weeks[o["seller_id"], o["buyer_id"]].append(monday(o["date_created"]))
    cells, sizes = defaultdict(Counter), Counter()
    for (seller, buyer), seen in weeks.items():
        sizes[seller, min(seen)] += 1
        for week in seen:
            cells[seller, min(seen), (week - min(seen)).days // 7][buyer] += 1
    return {k: (len(c), c.total(), sizes[k[:2]]) for k, c in cells.items()}


def test_retention_splits_weeks_on_monday(spark):
    # Made-up orders: Sunday night, Monday midnight, three weeks on; a second seller; two that do not count.
    at = lambda *t: dt.datetime(2026, *t)
    rows = [(1, 7, "paid", at(1, 4, 23, 59)), (1, 7, "paid", at(1, 5)), (1, 7, "paid", at(1, 26)), (1, 8, "paid", at(1, 4)), (2, 7, "paid", at(1, 26)),
            (1, 9, "Paid", at(1, 4)), (1, None, "paid", at(1, 4))]
    orders = spark.createDataFrame(rows, "seller_id long, buyer_id long, status string, date_created timestamp_ntz")
    first, later = dt.date(2025, 12, 29), dt.date(2026, 1, 26)
    assert rows_by(buyers.retention(orders), ["seller_id", "cohort_week", "week_no"]) == {
        (1, first, 0): (2, 2, 2), (1, first, 1): (1, 1, 2), (1, first, 4): (1, 1, 2), (2, later, 0): (1, 1, 1)}


def together(orders, lines):
    purchase = {o["order_id"]: (o["seller_id"], o["pack_id"] or None, None if o["pack_id"] else o["order_id"])
                for o in orders if o["status"] == "paid"}
    held = defaultdict(set)
    for line in lines:
        if line["order_id"] in purchase:
            held[purchase[line["order_id"]]].add(line["item_id"])
    pairs, single, everything = Counter(), Counter(), Counter()
    for (seller, *_), items in held.items():
        everything[seller] += 1
        single.update((seller, i) for i in items)
        pairs.update((seller, *p) for p in itertools.combinations(sorted(items, key=str.encode), 2))
    return {(s, a, b): (n, single[s, a], single[s, b], pytest.approx(n * everything[s] / (single[s, a] * single[s, b])))
            for (s, a, b), n in pairs.items()}


def test_packs_join_orders_of_one_seller(spark):
    # Made-up orders: a pack of two, the same pack number at another seller and as an order id, no pack twice, one unpaid.
    orders = spark.createDataFrame(
        [(1, 1, 50, "paid"), (2, 1, 50, "paid"), (3, 2, 50, "paid"), (50, 1, None, "paid"), (5, 1, 0, "paid"), (6, 1, 0, "paid"), (7, 1, 50, "open")],
        "order_id long, seller_id long, pack_id long, status string")
    lines = spark.createDataFrame(
        [(1, "b"), (1, "b"), (2, "a"), (2, "é"), (3, "a"), (3, "b"), (50, "a"), (50, "b"), (5, "a"), (6, "b"), (7, "z"), (99, "a")], "order_id long, item_id string")
    found = rows_by(baskets.bought_together(orders, lines), ["seller_id", "item_a", "item_b"])
    assert found == together(orders.collect(), lines.collect())
    assert found[1, "a", "b"][:3] == (2, 3, 3) and len(found) == 4


def problems(orders, lines, sellers):
    of = defaultdict(list)
    for line in lines:
        of[line["order_id"]].append(line)
    stored, known = {o["order_id"]: o for o in orders}, {s["seller_id"] for s in sellers}
    out = {}
    for order_id in {*stored, *of}:
        o, group = stored.get(order_id), of[order_id]
        amount = sum(x["quantity"] * x["unit_price"] for x in group) if group and all(x["unit_price"] is not None for x in group) else None
        total = o and o["total_amount"]
        found = {"unknown_order": not o, "unknown_seller": o and o["seller_id"] not in known, "no_lines": not group,
                 "total_differs": o and None not in (total, amount) and total != amount}
        out |= {(order_id, p): (o and o["seller_id"], len(group), total, amount) for p, holds in found.items() if holds}
    return out


def test_every_load_problem(spark):
    # Made-up tables with each problem, two at once, and an order that is right thanks to a negative line.
    d = Decimal
    orders = spark.createDataFrame([(1, 1, d(10)), (2, 9, d(5)), (3, 1, None), (4, 1, d(7)), (5, 1, d(1))], "order_id long, seller_id long, total_amount decimal(18,2)")
    lines = spark.createDataFrame([(1, 2, d(6)), (1, -1, d(2)), (3, 1, d(3)), (4, 1, d(7)), (4, 1, None), (5, 3, d(1)), (8, 2, d(4))], "order_id long, quantity int, unit_price decimal(18,2)")
    sellers = spark.createDataFrame([(1,), (1,)], "seller_id long")
    found = rows_by(validation.load_problems(orders, lines, sellers), ["order_id", "problem"])
    assert found == problems(orders.collect(), lines.collect(), sellers.collect())
    assert set(found) == {(2, "unknown_seller"), (2, "no_lines"), (5, "total_differs"), (8, "unknown_order")}


def test_field_paths_of_odd_documents(spark):
    # Made-up elements: a dotted name that reads like a nested one, a repeated name, empty containers, deep nesting, a huge number.
    body = '{"results": [{"a": {"b": 1}, "a.b": 2, "c": "x", "c": null}, {"d": {}, "l": [], "m": [1, "1", [true]]}, 5, %s1%s, {"n": %s, "f": 1e300}]}' % (
        "[" * 300, "]" * 300, "9" * 300)
    prepare(spark)
    found = rows_by(field_profile.field_profile(pages.elements(page_rows(spark, body))), ["path", "type"])
    count = {k: v[:2] for k, v in found.items() if "[][][]" not in k[0]}
    assert count == {
        ("$", "object"): (3, 3), ("$", "number"): (1, 1), ("$", "array"): (1, 1), ("$.a", "object"): (1, 1), ("$.a.b", "number"): (2, 1), ("$.c", "null"): (1, 1),
        ("$.d", "object"): (1, 1), ("$.l", "array"): (1, 1), ("$.m", "array"): (1, 1), ("$.m[]", "number"): (1, 1), ("$.m[]", "string"): (1, 1),
        ("$.m[]", "array"): (1, 1), ("$.m[][]", "boolean"): (1, 1), ("$[]", "array"): (1, 1), ("$[][]", "array"): (1, 1), ("$.n", "number"): (1, 1), ("$.f", "number"): (1, 1)}
    assert ("$" + "[]" * 300, "number") in found


REFRESHED = ["status", "status_detail", "paid_amount", "date_closed", "last_updated"]


def test_refresh_merges_newer_details_once(spark, tmp_path):
    # Made-up orders and detail responses.
    prepare(spark)
    day = lambda d: dt.datetime(2026, 1, d)
    order = lambda i, updated, created=1, closed=None: (i, 1, 5, 6, 7, "paid", "x", "t", "BRL", Decimal(1), Decimal(1), day(created), closed, updated, "{}", day(3))
    from orderflow.schemas import LANDED, ORDERS
    orders = spark.createDataFrame([order(1, day(2)), order(2, day(9)), order(3, None), order(4, day(2)), order(5, day(2), closed=day(2)), order(6, day(2), created=31), order(7, day(2))], ORDERS)
    newer = {"id": 77, "seller": {"id": 9}, "status": "cancelled", "paid_amount": "2.345", "last_updated": "2026-01-05T00:00:00Z", "date_created": "2020-01-01"}
    closed = newer | {"date_closed": "2026-01-04T00:00:00Z"}
    details = spark.createDataFrame(
        [(1, day(6), 200, json.dumps(closed)), (2, day(6), 200, json.dumps(newer)), (3, day(6), 200, json.dumps(newer)), (4, day(6), 200, json.dumps(newer)), (4, day(7), 500, "{}"),
         (5, day(6), 200, json.dumps(newer)), (6, day(6), 200, json.dumps(newer)), (7, day(6), 200, json.dumps({"status": "lost"}))], LANDED["order_details"])
    as_of = dt.datetime(2026, 2, 1)
    out = aged_orders.refresh(spark, orders, details, as_of, str(tmp_path / "first"))
    state = {r["order_id"]: r for r in spark.read.parquet(out.aged).collect()}
    assert {i: r["refreshed"] for i, r in state.items()} == {1: True, 2: False, 3: True, 4: False, 7: False}
    assert [state[1][c] for c in REFRESHED] == ["cancelled", None, Decimal("2.35"), day(4), day(5)]
    table = {r["order_id"]: r for r in spark.read.parquet(out.orders).collect()}
    before = {r["order_id"]: r for r in orders.collect()}
    assert {i for i in table if table[i] != before[i]} == {1, 3} and table.keys() == before.keys()
    assert (table[1]["pack_id"], table[1]["date_created"], table[1]["currency_id"], table[1]["synced_at"]) == (5, day(1), None, as_of)
    assert json.loads(table[1]["raw_json"]) == closed
    assert {r["order_id"] for r in spark.read.parquet(out.lookups).collect()} == {2, 3, 4, 7}
    again = aged_orders.refresh(spark, spark.read.parquet(out.orders), details, as_of, str(tmp_path / "second"))
    assert spark.read.parquet(again.aged).filter("refreshed").isEmpty()


def test_tables_synced_alone_equal_the_whole_sync(spark, folder, synced):
    assert Counter(jobs.orders_sync_items(spark, folder).collect()) == Counter(synced[1])
    assert Counter(jobs.orders_sync_sellers(spark, folder).collect()) == Counter(synced[2])
