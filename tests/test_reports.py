"""The reports against plain-Python versions over whole tables, and rules on small made-up rows."""

import datetime as dt
import itertools
import os
import re

import pytest
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.operators import history, sales
from orderflow.schemas import ARRIVAL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


@pytest.fixture(scope="module")
def synced(spark, folder):
    """The tables that the whole order sync writes, as rows."""
    out = jobs._run_sync(spark, folder, jobs.AS_OF)
    return spark.read.parquet(out.orders).collect(), spark.read.parquet(out.order_items).collect()


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


def by_key(df, keys, values):
    rows = df.collect()
    out = {tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in rows}
    assert len(out) == len(rows)
    return out


def spans(rows):
    """(order_id, from, to, status, detail) of rows (order_id, last_updated, arrival, status, detail)."""
    seen = {}
    for order, at, _, *state in sorted((r for r in rows if r[1]), key=lambda r: r[2]):
        seen[order, at] = state
    out = []
    for order, keys in itertools.groupby(sorted(seen), key=lambda k: k[0]):
        states = [(at, seen[order, at]) for _, at in keys]
        starts = states[:1] + [b for a, b in itertools.pairwise(states) if a[1] != b[1]]
        out += [(order, at, after, *state) for (at, state), after in zip(starts, [*(at for at, _ in starts[1:]), None])]
    return sorted(out, key=lambda r: r[:2])


def test_history_across_months_with_late_stale_copies(spark):
    # Made-up deliveries of two orders; the fourth arrives last but is older than the third.
    day = lambda month, day: dt.datetime(2026, month, day)
    rows = [(1, day(1, 5), 1, "confirmed", None), (1, day(1, 20), 2, "paid", None), (1, day(3, 2), 3, "paid", None), (1, day(2, 1), 4, "confirmed", None),
            (1, day(5, 1), 5, "paid", "refunded"), (1, day(5, 1), 6, "cancelled", None), (1, None, 7, "lost", None), (2, day(1, 1), 8, None, None)]
    ddl = "order_id long, last_updated timestamp_ntz, run_id long, status string, status_detail string"
    landed = spark.createDataFrame(rows, ddl).withColumns({c: F.lit(0) for c in ARRIVAL[1:]})
    found = history.status_spans(history.observed_states(landed.limit(0), landed)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == spans([(o, at, (run,), s, d) for o, at, run, s, d in rows])
    assert len(found) == 6


def test_equal_units_share_a_rank_and_null_currencies_rank_apart(spark):
    orders = spark.createDataFrame([(i, 1, "paid" if i else "open", dt.datetime(2026, 1, 1)) for i in range(5)],
                                   "order_id long, seller_id long, status string, date_created timestamp_ntz")
    lines = spark.createDataFrame([(1, "a", None, 5, None, None, None), (2, "b", 7, 3, "BRL", "old", None), (2, "b", None, 2, "BRL", "older", None), (3, "c", 1, 5, "BRL", "c", None),
                                   (4, "d", 1, 1, "BRL", "d", None), (4, "e", 1, 9, None, "e", None), (0, "f", 1, 99, "BRL", "f", None), (9, "g", 1, 99, "BRL", "g", None)],
                                  "order_id long, item_id string, variation_id long, quantity int, currency_id string, title string, unit_price decimal(18,2)")
    found = {r["item_id"]: (r["units"], r["rank"], r["title"], r["amount"]) for r in sales.best_sellers(orders, lines).collect()}
    assert found == {"a": (5, 2, None, None), "b": (5, 1, "old", None), "c": (5, 1, "c", None), "d": (1, 3, "d", None), "e": (9, 1, "e", None)}


def test_only_a_policy_block_of_the_latest_run_switches_the_source(spark):
    from orderflow.plans.sales_source import latest_runs
    from tests_support import PAGE_DDL

    t, block = dt.datetime(2026, 2, 1), '{"blocked_by":"PolicyAgent","code":"PA_1"}'  # made-up responses
    rows = [(1, 1, 0, 0, t, 403, block), (1, 2, 0, 0, t, 200, "{}"), (2, 3, 0, 0, t, 200, "{}"), (2, 3, 0, 50, t, 403, block), (3, 4, 0, 0, t, 403, "{}"),
            (4, 5, 0, 0, t, 403, block), (4, 5, 0, 0, t + dt.timedelta(hours=1), 200, "{}")]
    assert {r["seller_id"]: (r["run_id"], r["blocked"]) for r in latest_runs(spark.createDataFrame(rows, PAGE_DDL)).collect()} == {
        1: (2, False), 2: (3, True), 3: (4, False), 4: (5, False)}
