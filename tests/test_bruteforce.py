"""The order jobs against a plain-Python reading of the same rules, over whole tables."""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from orderflow import AS_OF, jobs

NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$")
INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
BIG = 2**63


def strict_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -BIG <= v < BIG else None
    if isinstance(v, float):
        if not math.isfinite(v):
            return None
        i = int(v)
        return i if -BIG <= i < BIG else None
    if isinstance(v, str) and INT_TEXT.match(v):
        i = int(v.strip())
        return i if -BIG <= i < BIG else None
    return None


def money(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        s = str(v)
    elif isinstance(v, str) and NUMERIC.match(v):
        s = v.strip()
    else:
        return None
    try:
        d = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def utc(v):
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    date, hm, sec, zone = m.groups()
    text = f"{date}T{hm or '00:00'}{sec or ':00'}{'+00:00' if zone in (None, 'Z') else zone}"
    try:
        t = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return t.astimezone(dt.UTC).replace(tzinfo=None)


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def present(obj, key):
    return isinstance(obj, dict) and key in obj and obj[key] is not None


def elements(data_dir):
    rows = pq.read_table(f"{data_dir}/order_pages.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        key = (r["run_id"], r["slice"], r["page_offset"])
        if key not in latest or r["fetched_at"] > latest[key][0]["fetched_at"]:
            latest[key] = (r, doc)
    out = {}
    for key, (r, doc) in latest.items():
        results = doc.get("results") if isinstance(doc, dict) else None
        if isinstance(results, list):
            for pos, e in enumerate(results):
                out[(*key, pos)] = (r["seller_id"], e)
    return out


def expected_order(seller_id, e):
    if not isinstance(e, dict):
        return "not_object", None
    if e.get("id") is None:
        return "missing_id", None
    oid = strict_int(e["id"])
    if oid is None:
        return "bad_id", None
    pack = e.get("pack_id") if e.get("pack_id") else e.get("packId")
    pack_id = strict_int(pack) if pack is not None else None
    if pack is not None and pack_id is None:
        return "bad_pack_id", None
    ids = {}
    for part in ("buyer", "shipping"):
        parent = e.get(part)
        raw = parent.get("id") if isinstance(parent, dict) else None
        ids[part] = strict_int(raw) if raw is not None else None
        if raw is not None and ids[part] is None:
            return f"bad_{part}_id", None
    created = utc(e.get("date_created"))
    return None, {
        "order_id": oid, "seller_id": seller_id, "pack_id": pack_id,
        "buyer_id": ids["buyer"], "shipping_id": ids["shipping"],
        "status": text(e.get("status")), "status_detail": text(e.get("status_detail")),
        "order_type": text(e.get("order_type")), "currency_id": text(e.get("currency_id")),
        "total_amount": money(e.get("total_amount")), "paid_amount": money(e.get("paid_amount")),
        "date_created": created if created is not None else AS_OF,
        "date_closed": utc(e.get("date_closed")), "last_updated": utc(e.get("last_updated")),
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    import os

    return os.path.join(os.path.dirname(sf001), request.param)


def test_flatten_matches(spark, folder):
    want = {k: e for k, (_, e) in elements(folder).items()}
    got = {(r["run_id"], r["slice"], r["page_offset"], r["pos"]): json.loads(r["element"])
           for r in jobs.order_pages_flatten(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_normalize_and_rejects_match(spark, folder):
    expected = {k: expected_order(s, e) for k, (s, e) in elements(folder).items()}
    normalized = {(r["run_id"], r["slice"], r["page_offset"], r["pos"]): r.asDict()
                  for r in jobs.orders_normalize(spark, folder).collect()}
    rejected = {(r["run_id"], r["slice"], r["page_offset"], r["pos"]): r["reject_reason"]
                for r in jobs.orders_rejects(spark, folder).collect()}
    assert not normalized.keys() & rejected.keys()
    assert normalized.keys() | rejected.keys() == expected.keys()
    for key, (reason, row) in expected.items():
        if reason is not None:
            assert rejected.get(key) == reason, key
            continue
        got = normalized[key]
        for col, value in row.items():
            assert got[col] == value, (key, col, got[col], value)


def test_collapse_matches(spark, folder):
    accepted = {}
    for key, (s, e) in elements(folder).items():
        reason, row = expected_order(s, e)
        if reason is None:
            accepted.setdefault(row["order_id"], []).append((key, row))
    got = {r["order_id"]: r for r in jobs.batch_collapse(spark, folder).collect()}
    assert got.keys() == accepted.keys()
    for oid, rows in accepted.items():
        rows.sort()
        first, last = rows[0][1], rows[-1][1]
        g = got[oid]
        assert g["deliveries"] == len(rows)
        assert (g["seller_id"], g["buyer_id"], g["pack_id"]) == (first["seller_id"], first["buyer_id"], first["pack_id"])
        assert (g["status"], g["total_amount"], g["last_updated"]) == (last["status"], last["total_amount"], last["last_updated"])
