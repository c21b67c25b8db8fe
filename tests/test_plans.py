"""Plan checks: order paths stay JVM-side, never build a cartesian product, and push
the status filter into the page scan."""

import pytest

from orderflow import jobs

LAZY_JOBS = [
    "order_pages_flatten", "orders_normalize", "orders_rejects", "order_items_explode", "order_detail_backfill",
    "order_items_rejects", "batch_collapse", "item_batch_collapse", "orders_upsert", "order_items_upsert",
    "recent_orders", "response_triage", "sync_run_status", "order_page_plan", "order_call_budget",
    "window_coverage_gaps", "stale_overwrites", "order_redeliveries", "reject_summary", "backfill_misses",
    "latest_billing_period", "report_csv_scan", "single_use_redemption", "token_ledger_upsert", "token_freshness",
    "order_volume_approx", "orders_replay_runs", "sellers_upsert",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_or_cartesian(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_status_filter_reaches_the_page_scan(spark, sf001):
    plan = jobs.orders_normalize(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "EqualTo(http_status,200)" in plan


@pytest.mark.parametrize("name", ["reject_summary", "backfill_misses"])
def test_branches_read_the_checkpointed_elements(spark, sf001, name):
    """Jobs reading the typed elements in several branches parse the pages once: the
    returned plan reads the checkpoint, never the landed page table."""
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    assert "order_pages" not in plan
    assert "Scan ExistingRDD" in plan or "ExistingRDD" in plan


@pytest.mark.parametrize("name", ["orders_upsert", "order_items_upsert"])
def test_upserts_skip_pages_from_before_the_cutoff(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "Or(GreaterThanOrEqual(fetched_at," in plan


def test_pages_of_recent_runs_equal_a_plain_reading(spark, odd):
    tables, cutoff = jobs._tables(spark, odd), jobs.UPSERT_CUTOFF
    pages = tables.order_pages.drop("body")
    rows, starts = pages.collect(), {}
    for row in rows:
        if row["fetched_at"] is not None:
            starts[row["run_id"]] = min(row["fetched_at"], starts.get(row["run_id"], row["fetched_at"]))
    want = [tuple(row) for row in rows if row["run_id"] is not None and row["run_id"] in starts and starts[row["run_id"]] >= cutoff]
    got = [tuple(row) for row in jobs._pages_since(tables, cutoff).select(*pages.columns).collect()]
    assert 0 < len(got) < len(rows) and sorted(map(str, got)) == sorted(map(str, want))
