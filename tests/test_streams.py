"""Streaming jobs equal their batch jobs, across micro-batch splits and restarts."""

import datetime as dt
from collections import Counter

import pytest
from tests_support import page_rows
from pyspark.sql import functions as F

from orderflow import jobs, schemas
from orderflow.plans import order_sync as SYNC
from orderflow.session import AS_OF, fresh_dir, prepare
from orderflow.sources.landed import read_table
from orderflow.streaming import ledger_streams as LST
from orderflow.streaming import orders_stream as OS
from orderflow.streaming import snapshots as SN
from orderflow.streaming.buckets import BucketedTables

TABLES = ["order_pages", "order_details", "seller_profiles", "synced_orders", "synced_order_items",
          "attempts", "issued_keys", "state_ledger", "token_grants", "token_ledger"]


@pytest.fixture(scope="module")
def split_dir(spark, sf001):
    """A copy of the tables with each streamed table spread over three files."""
    prepare(spark)
    root = fresh_dir(spark, "split-tables")
    for name in TABLES:
        df = read_table(spark, sf001, name)
        parts = 3 if name in ("order_pages", "attempts", "token_grants") else 1
        df.repartition(parts).write.parquet(f"{root}/{name}.parquet")
    return root


def without(df, *cols):
    return sorted(tuple(r) for r in df.drop(*cols).collect())


def test_orders_stream_equals_batch(spark, split_dir):
    batch = jobs.orders_sync(spark, split_dir)
    stream = jobs.orders_sync_stream(spark, split_dir, max_files_per_trigger=1)
    assert without(stream, "synced_at") == without(batch, "synced_at")


def test_orders_stream_resumes_after_stop(spark, split_dir):
    t = {n: read_table(spark, split_dir, n) for n in TABLES}
    staged = fresh_dir(spark, "staged-pages")
    files = t["order_pages"].repartition(2)
    files.filter("run_id % 2 = 0").write.parquet(f"{staged}/order_pages.parquet")
    out = OS.new_output(spark)
    stream = SN.stream_table(spark, staged, "order_pages")
    OS.run(spark, stream, t["order_details"], t["seller_profiles"], t["synced_orders"], t["synced_order_items"], out)
    files.filter("run_id % 2 = 1").write.mode("append").parquet(f"{staged}/order_pages.parquet")
    stream = SN.stream_table(spark, staged, "order_pages")
    OS.run(spark, stream, t["order_details"], t["seller_profiles"], t["synced_orders"], t["synced_order_items"], out)
    resumed = OS.current_orders(spark, out, t["synced_orders"])
    assert without(resumed, "synced_at") == without(jobs.orders_sync(spark, split_dir), "synced_at")


@pytest.mark.parametrize("newest_first", [False, True])
def test_a_page_landed_again_withdraws_its_earlier_copy(spark, sf001, newest_first):
    # Made-up orders: the second copy of the first page has another status and lacks order -2; that of the second page is empty.
    first = page_rows(spark, [{"id": -1, "status": "zeta"}, {"id": -2}], [{"id": -3}])
    again = page_rows(spark, [{"id": -1, "status": "alpha"}], []).withColumn("fetched_at", F.expr("fetched_at + interval 1 hour"))
    t = {n: read_table(spark, sf001, n) for n in TABLES}
    staged, out = fresh_dir(spark, "landed-again"), OS.new_output(spark)
    for pages in (again, first) if newest_first else (first, again):
        pages.coalesce(1).write.mode("append").parquet(f"{staged}/order_pages.parquet")
        OS.run(spark, SN.stream_table(spark, staged, "order_pages"), t["order_details"], t["seller_profiles"],
               t["synced_orders"], t["synced_order_items"], out)
    got = OS.current_orders(spark, out, t["synced_orders"]).where("order_id < 0")
    assert [(r["order_id"], r["status"]) for r in got.collect()] == [(-1, "alpha")]


def test_triage_stream_equals_batch(spark, split_dir):
    got = jobs.response_triage_stream(spark, split_dir, max_files_per_trigger=1)
    triage = jobs.response_triage(spark, split_dir).filter(F.col("source") == "order_pages")
    want = triage.groupBy(F.split("ref", "/")[0].cast("bigint").alias("seller_id"),
                          F.to_date("fetched_at").alias("day"), "label").count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_redemption_stream_equals_batch(spark, split_dir):
    got = jobs.single_use_redemption_stream(spark, split_dir, max_files_per_trigger=1)
    want = jobs.single_use_redemption(spark, split_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_token_stream_equals_batch(spark, split_dir):
    got = jobs.token_ledger_stream(spark, split_dir, max_files_per_trigger=1)
    want = jobs.token_ledger_sync(spark, split_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_token_stream_restart_processes_nothing_twice(spark, split_dir):
    t = {n: read_table(spark, split_dir, n) for n in ("token_grants", "token_ledger")}
    root = fresh_dir(spark, "token-restart")
    for _ in range(2):
        stream = SN.stream_table(spark, split_dir, "token_grants")
        LST.token_ledger(spark, stream, t["token_ledger"], root, f"{root}/_checkpoint")
    assert len(SN.epochs(spark, f"{root}/ledger")) == 1
    got = SN.latest(spark, f"{root}/ledger", schemas.TOKEN_LEDGER)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in jobs.token_ledger_sync(spark, split_dir).collect())


def test_a_micro_batch_rewrites_only_the_buckets_it_touches(spark, sf001):
    # Made-up orders; neighbouring ids share a bucket.
    t = {n: read_table(spark, sf001, n) for n in TABLES}
    staged, out = fresh_dir(spark, "few-buckets"), OS.new_output(spark)
    for page in ([{"id": 5}, {"id": 6}], [{"id": 5, "status": "paid"}]):
        page_rows(spark, page).withColumn("run_id", F.lit(len(page))).coalesce(1).write.mode("append").parquet(f"{staged}/order_pages.parquet")
        OS.run(spark, SN.stream_table(spark, staged, "order_pages"), t["order_details"], t["seller_profiles"],
               t["synced_orders"], t["synced_order_items"], out)
    where = BucketedTables(spark, out.root).where
    assert len({b for (name, b) in where if name == "orders"}) > 10
    assert [e for (name, _), e in where.items() if name == "orders" and e != OS.STORED] == [1]
    assert OS.current_orders(spark, out, t["synced_orders"]).count() == t["synced_orders"].count() + 2


def test_lines_of_the_stream_equal_batch(spark, split_dir):
    t = {n: read_table(spark, split_dir, n) for n in TABLES}
    out = OS.new_output(spark)
    stream = SN.stream_table(spark, split_dir, "order_pages", 1)
    OS.run(spark, stream, t["order_details"], t["seller_profiles"], t["synced_orders"], t["synced_order_items"], out, buckets=5)
    lines = OS.current_items(spark, out, t["synced_order_items"])
    batch = jobs.orders_sync_items(spark, split_dir)
    assert Counter(lines.drop("synced_at").collect()) == Counter(batch.drop("synced_at").collect())


@pytest.fixture
def land(spark, sf001):
    """Lands made-up pages one after the other and runs the stream after each."""
    t = {n: read_table(spark, sf001, n) for n in TABLES}
    staged, out = fresh_dir(spark, "landed-in-turn"), OS.new_output(spark)

    def run(*pages):
        for page in pages:
            page.coalesce(1).write.mode("append").parquet(f"{staged}/order_pages.parquet")
            OS.run(spark, SN.stream_table(spark, staged, "order_pages"), t["order_details"], t["seller_profiles"],
                   t["synced_orders"], t["synced_order_items"], out)
        return out, OS.current_orders(spark, out, t["synced_orders"]).where("order_id < 0").orderBy("order_id").collect()

    return run


def of_run(pages, run_id):
    return pages.withColumn("run_id", F.lit(run_id).cast("bigint"))


def test_elements_are_written_once_unless_withdrawn(spark, land):
    first, second = (of_run(page_rows(spark, [{"id": -1, "status": s}]), run) for run, s in enumerate(("new", "paid")))
    out, rows = land(first, second)
    parts = BucketedTables(spark, out.root).parts
    assert [e for (name, _), e in parts.items() if name == "_landed"] == [[0, 1]]
    assert not [name for name, _ in parts if name == "_elements"]
    assert [r["status"] for r in rows] == ["paid"]


def test_many_parts_of_a_bucket_are_put_together(spark, land, monkeypatch):
    monkeypatch.setattr(OS, "PARTS", 1)
    out, rows = land(*[of_run(page_rows(spark, [{"id": -1, "status": str(run)}, {"id": -2 - run}]), run) for run in range(3)])
    parts = BucketedTables(spark, out.root).parts
    assert max(len(e) for e in parts.values()) == 1
    assert [(r["order_id"], r["status"]) for r in rows] == [(-4, None), (-3, None), (-2, None), (-1, "2")]


def test_only_changed_orders_get_a_new_time(spark, land, monkeypatch):
    times = iter([dt.datetime(2026, 3, day) for day in (1, 2, 3)])
    monkeypatch.setattr(OS, "_now", lambda: next(times))
    same = {"id": -1, "status": "paid", "date_created": "2026-02-01T00:00:00Z"}
    failed = page_rows(spark, "", status=500)
    _, rows = land(of_run(page_rows(spark, [same, {"id": -2, "status": "new"}]), 1), failed,
                   of_run(page_rows(spark, [same, {"id": -2, "status": "paid"}]), 2))
    assert [(r["order_id"], r["synced_at"].day) for r in rows] == [(-2, 3), (-1, 1)]


def test_the_merge_of_orders_moves_each_side_once(spark, sf001):
    stored = read_table(spark, sf001, "synced_orders")
    batch = SYNC.collapse_orders(stored.select("*", *[F.lit(0).alias(c) for c in schemas.ARRIVAL]))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = SYNC.merge_orders(stored, OS.with_earlier_times(batch, stored, ["order_id"]), AS_OF, carry=OS.BEFORE)
        plan = OS.unchanged_keep_their_time(merged)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3  # the batch, its earlier times and the stored orders
