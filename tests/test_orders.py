"""Order elements: typing rules, rejects and the pack-id alias rule."""

import datetime as dt
from decimal import Decimal

from tests_support import page_rows
from orderflow import AS_OF
from orderflow.operators import orders as O
from orderflow.operators import pages as P
from orderflow.session import prepare


def typed_by_id(spark, elements):
    prepare(spark)
    df = O.typed(P.elements(page_rows(spark, elements)), AS_OF)
    return {r["pos"]: r for r in df.collect()}


def test_order_fields_and_rejects(spark):
    elements = [
        {"id": 1, "total_amount": 59.9, "date_created": "2026-02-10T22:30:00.000-03:00"},
        {"id": "2", "pack_id": 0, "packId": 77},
        {"id": 0, "packId": 0},
        {"id": 3, "pack_id": 0},
        {"id": 4, "buyer": 9, "total_amount": "abc", "paid_amount": True},
        {"id": 5, "date_closed": "2026-02", "last_updated": "2026-02-11T08:00:00"},
        {"status": "paid"},
        {"id": 6, "buyer": {"id": "x"}},
        {"id": 7, "packId": ""},
        "text element",
        {"id": "#8"},
        {"id": 9, "shipping": {"id": None}, "buyer": {}},
        {"id": 2.9, "status": 5},
    ]
    r = typed_by_id(spark, elements)
    assert r[0]["reject_reason"] is None and r[0]["total_amount"] == Decimal("59.90")
    assert r[0]["date_created"] == dt.datetime(2026, 2, 11, 1, 30)
    assert r[1]["order_id"] == 2 and r[1]["pack_id"] == 77 and r[1]["date_created"] == AS_OF
    assert r[2]["reject_reason"] is None and r[2]["order_id"] == 0 and r[2]["pack_id"] == 0
    assert r[3]["pack_id"] is None and r[3]["reject_reason"] is None
    assert r[4]["reject_reason"] is None and r[4]["buyer_id"] is None
    assert r[4]["total_amount"] is None and r[4]["paid_amount"] is None
    assert r[5]["date_closed"] is None and r[5]["last_updated"] == dt.datetime(2026, 2, 11, 8, 0)
    assert r[6]["reject_reason"] == "missing_id"
    assert r[7]["reject_reason"] == "bad_buyer_id"
    assert r[8]["reject_reason"] == "bad_pack_id"
    assert r[9]["reject_reason"] == "not_object"
    assert r[10]["reject_reason"] == "bad_id"
    assert r[11]["reject_reason"] is None and r[11]["shipping_id"] is None
    assert r[12]["order_id"] == 2 and r[12]["status"] == "5"


def test_pack_alias_rule(spark):
    prepare(spark)
    elements = [
        {"id": 1, "pack_id": 0, "packId": 77},
        {"id": 2, "pack_id": 5},
        {"id": 3, "pack_id": None, "packId": 0},
        {"id": 4, "pack_id": "", "packId": ""},
        {"id": 5},
        {"id": 6, "pack_id": "0"},
    ]
    rows = {r["pos"]: r for r in O.pack_aliases(P.elements(page_rows(spark, elements))).collect()}
    assert (rows[0]["chosen"], rows[0]["source"]) == ("77", "packId")
    assert (rows[1]["chosen"], rows[1]["source"]) == ("5", "pack_id")
    assert (rows[2]["chosen"], rows[2]["source"]) == ("0", "packId")
    assert (rows[3]["chosen"], rows[3]["source"]) == ('""', "packId")
    assert (rows[4]["chosen"], rows[4]["source"]) == (None, None)
    assert (rows[5]["chosen"], rows[5]["source"]) == ('"0"', "pack_id")


def test_repeated_member_keeps_last_and_bad_pages_give_nothing(spark):
    prepare(spark)
    body = '{"results":[{"id":1}],"results":[{"id":2},{"id":3}]}'
    pages = page_rows(spark, body, '{"results":null}', '{"results":{"id":1}}', '{"results":[{"id":4}', "<html>")
    got = sorted(r["element"] for r in P.flatten(pages).collect())
    assert got == ['{"id":2}', '{"id":3}']


def test_same_page_landed_twice_counts_once(spark):
    prepare(spark)
    pages = page_rows(spark, [{"id": 1}]).unionAll(page_rows(spark, [{"id": 1}]))
    assert P.flatten(pages).count() == 1


def test_timestamps_loose_forms_are_null(spark):
    prepare(spark)
    values = [
        "2026-01-15T10:00:00Z", "2026-01-15 10:00", "2026-01-15", "2026-01-15T10:00:00.123456-03:00",
        "2026-01", "15/01/2026 10:00", "2026-2-1", "", "2026-02-30T00:00:00", 1700000000,
    ]
    elements = [{"id": i, "date_closed": v} for i, v in enumerate(values)]
    r = {row["pos"]: row["date_closed"] for row in O.date_fields(P.elements(page_rows(spark, elements))).collect()}
    assert r[0] == dt.datetime(2026, 1, 15, 10, 0)
    assert r[1] == dt.datetime(2026, 1, 15, 10, 0)
    assert r[2] == dt.datetime(2026, 1, 15, 0, 0)
    assert r[3] == dt.datetime(2026, 1, 15, 13, 0, 0, 123456)
    assert all(r[i] is None for i in range(4, 10))


def test_session_time_zone_does_not_shift_results(spark):
    prepare(spark)
    elements = [{"id": 1, "date_created": "1999-10-03T00:00:00"}, {"id": 2, "date_created": "2026-01-15T10:00:00-03:00"}]
    before = sorted(O.date_fields(P.elements(page_rows(spark, elements))).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(O.date_fields(P.elements(page_rows(spark, elements))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
