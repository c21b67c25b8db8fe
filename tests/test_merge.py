"""Keyed merges: arrival order, insert-only columns, null overwrites and the laws."""

import datetime as dt
from decimal import Decimal

from orderflow import AS_OF, schemas
from orderflow.operators import merge as M
from orderflow.operators import orders as O
from orderflow.plans import order_sync as SYNC

ARRIVAL_ROW = "run_id bigint, slice int, page_offset int, pos int, "
NORMALIZED = ARRIVAL_ROW + ", ".join(
    f"{c} {t}" for c, t in [
        ("order_id", "bigint"), ("seller_id", "bigint"), ("pack_id", "bigint"), ("buyer_id", "bigint"),
        ("shipping_id", "bigint"), ("status", "string"), ("status_detail", "string"), ("order_type", "string"),
        ("currency_id", "string"), ("total_amount", "decimal(18,2)"), ("paid_amount", "decimal(18,2)"),
        ("date_created", "timestamp_ntz"), ("date_closed", "timestamp_ntz"), ("last_updated", "timestamp_ntz"),
        ("raw_json", "string"),
    ]
)


def order(run, pos, oid, buyer=None, status=None, shipping=None, paid=None, updated=None):
    return (run, 0, 0, pos, oid, 1, None, buyer, shipping, status, None, None, "BRL", None, paid,
            dt.datetime(2026, 2, 1), None, updated, "{}")


def test_collapse_first_and_last_arrival(spark):
    rows = [order(2, 0, 10, buyer=2, status="paid"), order(1, 0, 10, buyer=1, status="new"),
            order(3, 0, 11, updated=dt.datetime(2026, 2, 9)), order(2, 5, 11, updated=dt.datetime(2026, 2, 11))]
    out = {r["order_id"]: r for r in SYNC.collapse_orders(spark.createDataFrame(rows, NORMALIZED)).collect()}
    assert out[10]["buyer_id"] == 1 and out[10]["status"] == "paid" and out[10]["deliveries"] == 2
    assert out[10]["first_arrival"] == 1 and out[10]["last_arrival"] == 2
    assert out[11]["last_updated"] == dt.datetime(2026, 2, 9)


def stored(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_merge_null_overwrites_and_keeps_ids(spark):
    target = stored(spark, [(10, 1, None, 7, None, "paid", None, None, "BRL", None, Decimal("10.00"), dt.datetime(2026, 1, 1), None, None, "{}", None),
                            (20, 1, None, 8, None, "paid", None, None, "BRL", None, Decimal("10.00"), dt.datetime(2026, 1, 1), None, None, "{}", None)])
    batch = SYNC.collapse_orders(spark.createDataFrame([order(1, 0, 10, buyer=99, shipping=5)], NORMALIZED)).drop(
        "first_arrival", "last_arrival", "deliveries")
    out = {r["order_id"]: r for r in SYNC.merge_orders(target, batch, AS_OF).collect()}
    assert out[10]["buyer_id"] == 7 and out[10]["shipping_id"] is None
    assert out[10]["paid_amount"] is None and out[10]["synced_at"] == AS_OF
    assert out[20]["synced_at"] is None and out[20]["paid_amount"] == Decimal("10.00")


def test_merge_laws(spark):
    target = stored(spark, [])
    rows = [order(1, 0, 10, status="new"), order(2, 0, 10, status="paid"), order(2, 1, 11, status="x")]
    batch = spark.createDataFrame(rows, NORMALIZED)
    whole = SYNC.merge_orders(target, SYNC.collapse_orders(batch).drop("first_arrival", "last_arrival", "deliveries"), AS_OF)
    twice = SYNC.merge_orders(whole, SYNC.collapse_orders(batch).drop("first_arrival", "last_arrival", "deliveries"), AS_OF)
    assert sorted(whole.collect()) == sorted(twice.collect())
    step = target
    for run in (1, 2):
        part = batch.filter(f"run_id = {run}")
        step = SYNC.merge_orders(step, SYNC.collapse_orders(part).drop("first_arrival", "last_arrival", "deliveries"), AS_OF)
    assert sorted(step.collect()) == sorted(whole.collect())


def test_null_safe_line_key(spark):
    target = spark.createDataFrame(
        [(1, "A", None, "old", None, 1, "BRL", None, None, None, "{}", None),
         (1, "B", None, "keep", None, 1, "BRL", None, None, None, "{}", None)], schemas.ORDER_ITEMS)
    batch = spark.createDataFrame([(1, "A", None, "new", None, 2, "BRL", None, None, None, "{}")],
                                  "order_id bigint, item_id string, variation_id bigint, title string, sku string, "
                                  "quantity int, currency_id string, unit_price decimal(18,2), "
                                  "full_unit_price decimal(18,2), sale_fee decimal(18,2), raw_json string")
    out = {r["item_id"]: r for r in SYNC.merge_lines(target, batch, AS_OF).collect()}
    assert len(out) == 2 and out["A"]["title"] == "new" and out["B"]["title"] == "keep"
    assert out["A"]["synced_at"] == AS_OF and out["B"]["synced_at"] is None


def test_collapse_generic_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, None)], "k int, seq int, v string")
    out = M.collapse(df, ["k"], ["seq"], last_cols=["v"]).collect()
    assert out[0]["v"] is None


def test_insert_only_columns_constant():
    assert O.INSERT_ONLY == ["seller_id", "pack_id", "buyer_id", "shipping_id"]
