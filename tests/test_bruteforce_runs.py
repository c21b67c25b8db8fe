"""Run-level reports against a plain-Python reading of their rules, over whole tables."""

import json
import math
import os

import pyarrow.parquet as pq
import pytest

from orderflow import jobs
from test_bruteforce import elements, expected_order, strict_int


def label(status, body):
    if status == 403:
        try:
            doc = json.loads(body) if body else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and doc.get("blocked_by") == "PolicyAgent" and isinstance(doc.get("code"), str) \
                and doc["code"].startswith("PA_"):
            return "policy_blocked"
    if status in (401, 403):
        return "auth"
    if status == 429:
        return "throttled"
    if status in (500, 502, 503, 504):
        return "transient"
    if status == 404:
        return "not_found"
    if status >= 400:
        return "error"
    return "ok"


def parsed(body):
    if not body:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def pages(folder):
    return pq.read_table(f"{folder}/order_pages.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def test_page_plan(spark, folder):
    rows = pages(folder)
    slices = {(r["seller_id"], r["run_id"], r["slice"]) for r in rows}
    landed = {}
    for r in rows:
        doc = parsed(r["body"])
        if label(r["http_status"], r["body"]) == "ok" and doc is not None:
            landed.setdefault((r["seller_id"], r["run_id"], r["slice"]), []).append((r, doc))
    want = {}
    for key in slices:
        got = landed.get(key, [])
        first = [x for x in got if x[0]["page_offset"] == 0]
        total = None
        if first:
            doc = max(first, key=lambda x: x[0]["fetched_at"])[1]
            paging = doc.get("paging") if isinstance(doc, dict) else None
            total = strict_int(paging.get("total")) if isinstance(paging, dict) and paging.get("total") is not None else None
        last = ((total - 1) // 50) * 50 if total is not None and total > 0 else 0
        empties = [r["page_offset"] for r, doc in got
                   if isinstance(doc, dict) and doc.get("results") == [] and r["page_offset"] % 50 == 0]
        if empties:
            last = min(last, min(empties))
        expected = list(range(0, last + 1, 50))
        offsets = {r["page_offset"] for r, _ in got}
        missing = [o for o in expected if o not in offsets]
        want[key] = (total, len(expected), len(expected) - len(missing), missing, not missing)
    out = {(r["seller_id"], r["run_id"], r["slice"]): (r["total"], r["expected_pages"], r["landed_pages"],
                                                        list(r["missing_offsets"]), r["complete"])
           for r in jobs.order_page_plan(spark, folder).collect()}
    assert out == want


def test_run_status(spark, folder):
    rows = pages(folder)
    latest = {}
    for r in rows:
        key = (r["seller_id"], r["run_id"], r["slice"], r["page_offset"])
        if key not in latest or r["fetched_at"] > latest[key]["fetched_at"]:
            latest[key] = r
    want = {}
    for (seller, run, slice_, offset), r in sorted(latest.items(), key=lambda kv: (kv[0][2], kv[0][3], kv[1]["fetched_at"])):
        w = want.setdefault((seller, run), {"pages": 0, "ok": 0, "failure": None, "elements": 0, "accepted": 0})
        w["pages"] += 1
        lab = label(r["http_status"], r["body"])
        failure = lab if lab != "ok" else ("unparsable" if parsed(r["body"]) is None else None)
        if failure is None:
            w["ok"] += 1
        elif w["failure"] is None:
            w["failure"] = failure
    for (run, _slice, _offset, _pos), (seller, e) in elements(folder).items():
        w = want[(seller, run)]
        w["elements"] += 1
        if expected_order(seller, e)[0] is None:
            w["accepted"] += 1
    got = {(r["seller_id"], r["run_id"]): r for r in jobs.sync_run_status(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert (g["pages"], g["ok_pages"], g["first_failure"]) == (w["pages"], w["ok"], w["failure"]), key
        assert (g["elements"], g["accepted"], g["rejected"]) == (w["elements"], w["accepted"], w["elements"] - w["accepted"]), key


def test_call_budget(spark, folder):
    rows = pages(folder)
    slices = {}
    for r in rows:
        slices.setdefault((r["seller_id"], r["run_id"]), set()).add(r["slice"])
    first = {}
    for r in rows:
        if r["page_offset"] != 0:
            continue
        key = (r["seller_id"], r["run_id"], r["slice"])
        if key not in first or r["fetched_at"] > first[key]["fetched_at"]:
            first[key] = r
    want = {}
    for (seller, run), ss in slices.items():
        calls = 0
        for s in ss:
            r = first.get((seller, run, s))
            doc = parsed(r["body"]) if r else None
            if r is None or label(r["http_status"], r["body"]) != "ok" or doc is None:
                calls = None
                break
            paging = doc.get("paging") if isinstance(doc, dict) else None
            total = strict_int(paging.get("total")) if isinstance(paging, dict) and paging.get("total") is not None else None
            calls += 1 if total is None else max(1, math.ceil(total / 50))
        want[(seller, run)] = [calls, 0]
    for (run, _s, _o, _p), (seller, e) in elements(folder).items():
        if expected_order(seller, e)[0] is None and not e.get("order_items"):
            want[(seller, run)][1] += 1
    got = {(r["seller_id"], r["run_id"]): [r["search_calls"], r["detail_calls"], r["calls"]]
           for r in jobs.order_call_budget(spark, folder).collect()}
    assert got == {k: [s, d, None if s is None else s + d] for k, (s, d) in want.items()}
