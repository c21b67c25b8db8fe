"""Order lines: line typing, quarantine of bad variations and the detail backfill."""

import datetime as dt
import json

from tests_support import page_rows
from orderflow import AS_OF
from orderflow.operators import items as I
from orderflow.operators import orders as O
from orderflow.operators import pages as P
from orderflow.session import prepare

DETAIL_SCHEMA = "order_id bigint, fetched_at timestamp_ntz, http_status int, body string"


def accepted(spark, elements):
    prepare(spark)
    return O.accepted(O.typed(P.elements(page_rows(spark, elements)), AS_OF))


def test_line_rules(spark):
    lines = [
        {"item": {"id": "A", "seller_sku": "", "sku": "S2"}, "sku": "S4", "quantity": "3"},
        {"item": "junk", "item_id": 42, "quantity": 2.9, "currency_id": "USD"},
        {"item": {"id": "B", "variation_id": 0}, "quantity": "2.9"},
        {"item": {"id": "0"}},
        {"item": {"id": 0}},
        7,
        None,
        {"item": {"id": "C", "variation_id": "x"}},
        {"item": {"id": "D", "variation_id": "12"}, "quantity": -1, "unit_price": "10.005"},
    ]
    orders = accepted(spark, [{"id": 1, "currency_id": "BRL", "order_items": lines}])
    rows = {r["item_pos"]: r for r in I.search_lines(orders).collect()}
    assert rows[0]["sku"] == "S2" and rows[0]["quantity"] == 3 and rows[0]["currency_id"] == "BRL"
    assert rows[1]["item_id"] == "42" and rows[1]["quantity"] == 2 and rows[1]["currency_id"] == "USD"
    assert rows[2]["variation_id"] is None and rows[2]["quantity"] == 0
    assert rows[3]["item_id"] == "0"
    assert 4 not in rows and 5 not in rows and 6 not in rows
    assert rows[7]["bad_variation"] and not rows[0]["bad_variation"]
    assert rows[8]["variation_id"] == 12 and rows[8]["quantity"] == -1 and str(rows[8]["unit_price"]) == "10.01"
    assert json.loads(rows[0]["raw_json"]) == lines[0]


def details(spark, rows):
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def test_backfill_rules(spark):
    t = dt.datetime(2026, 2, 2)
    elements = [
        {"id": 1, "currency_id": "BRL", "status": "paid", "order_items": [{"item": {"id": "S"}}]},
        {"id": 2, "currency_id": "BRL", "status": "paid", "order_items": []},
        {"id": 3, "currency_id": "BRL"},
        {"id": 4, "currency_id": "BRL", "order_items": {"a": 1}},
    ]
    orders = accepted(spark, elements)
    d = details(spark, [
        (1, t, 200, json.dumps({"id": 1, "order_items": [{"item": {"id": "OTHER"}}]})),
        (2, t, 200, json.dumps({"id": 2, "currency_id": "USD", "status": "cancelled", "order_items": [{"item": {"id": "L"}}]})),
        (2, t - dt.timedelta(days=1), 200, json.dumps({"id": 2, "currency_id": "EUR", "order_items": [{"item": {"id": "OLD"}}]})),
        (3, t, 404, '{"message":"not found"}'),
        (4, t, 200, json.dumps({"id": 4, "order_items": [{"item": {"id": "X"}}]})),
    ])
    got = I.backfill_lines(orders, I.detail_latest(d)).collect()
    assert [(r["order_id"], r["item_id"], r["currency_id"]) for r in got] == [(2, "L", "USD")]
    header = {r["order_id"]: r for r in orders.collect()}
    assert header[2]["currency_id"] == "BRL" and header[2]["status"] == "paid"


def test_detail_latest_usable(spark):
    t = dt.datetime(2026, 2, 2)
    d = details(spark, [(1, t, 200, "{}"), (2, t, 500, None), (3, t, 200, '{"id":3}'), (4, t, 200, "[1]")])
    usable = {r["order_id"]: r["usable"] for r in I.detail_latest(d).collect()}
    assert usable == {1: False, 2: False, 3: True, 4: False}


def _line_rows(df):
    cols = [*I.LINE_KEY, "source", "order_id", "item_id", "variation_id", "quantity", "currency_id",
            "unit_price", "raw_json", "bad_variation"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_order_lines_equal_both_kinds(spark, sf001, odd):
    """The one-pass lines equal search lines plus backfilled lines, over whole tables."""
    from orderflow.sources.landed import Landed

    for folder in (sf001, odd):
        t = Landed(spark, folder)
        acc = O.accepted(O.typed(P.elements(t.order_pages), AS_OF))
        latest = I.detail_latest(t.order_details)
        both = I.search_lines(acc).unionByName(I.backfill_lines(acc, latest))
        one = I.order_lines(acc, latest)
        assert _line_rows(one) == _line_rows(both)
        assert one.filter("source = 'detail'").count() > 0
