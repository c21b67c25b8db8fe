"""Monitoring jobs rebuilt from the tested jobs they summarise, over whole tables."""

import json
import os
from collections import defaultdict

import pytest

from orderflow import jobs
from orderflow.schemas import ARRIVAL


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def arrival(row):
    return tuple(row[c] for c in ARRIVAL)


def test_reject_summary_counts_the_rejects(spark, folder):
    seller_of = {arrival(r): r["seller_id"] for r in jobs.orders_normalize(spark, folder).collect()}
    groups = defaultdict(list)
    for r in jobs.orders_rejects(spark, folder).collect():
        groups[(r["seller_id"], "order", r["reject_reason"])].append(r["run_id"])
    for r in jobs.order_items_rejects(spark, folder).collect():
        groups[(seller_of[arrival(r)], "line", "bad_variation_id")].append(r["run_id"])
    want = {k: (len(v), len(set(v))) for k, v in groups.items()}
    got = {(r["seller_id"], r["kind"], r["reason"]): (r["rows"], r["runs"])
           for r in jobs.reject_summary(spark, folder).collect()}
    assert got == want


def test_backfill_misses_follow_the_lines(spark, folder):
    accepted = jobs.orders_normalize(spark, folder).collect()
    with_lines = {arrival(r) for r in jobs.order_items_explode(spark, folder).collect()}
    with_lines |= {arrival(r) for r in jobs.order_detail_backfill(spark, folder).collect()}
    latest = {r["order_id"]: r for r in jobs.detail_latest(spark, folder).collect()}
    want = {}
    for r in accepted:
        if arrival(r) in with_lines:
            continue
        items = json.loads(r["raw_json"]).get("order_items")
        detail = latest.get(r["order_id"])
        if items and not isinstance(items, list):
            reason = "not_array"
        elif items:
            reason = "unusable_lines"
        elif detail is None:
            reason = "no_detail"
        elif detail["http_status"] == 404:
            reason = "not_found"
        elif detail["http_status"] != 200:
            reason = "failed"
        elif not detail["usable"]:
            reason = "empty"
        else:
            reason = "no_lines"
        want[arrival(r)] = (r["order_id"], r["seller_id"], reason)
    got = {arrival(r): (r["order_id"], r["seller_id"], r["reason"])
           for r in jobs.backfill_misses(spark, folder).collect()}
    assert got == want
    assert got
