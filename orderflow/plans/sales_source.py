"""Where each seller's sales are to come from: the order search, or the billing report where policy blocks the search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators import billing as B
from orderflow.operators import pages as P
from orderflow.plans import billing_sync as BS

BLOCKED = "policy_blocked"


def latest_runs(order_pages: DataFrame) -> DataFrame:
    """``seller_id``, its latest ``run_id`` and whether policy ``blocked`` one of that run's pages.

    Of several copies of a page the latest counts.  Labels are taken before the first
    shuffle, so no body is moved, and every step combines before it shuffles."""
    labelled = order_pages.select("seller_id", *P.PAGE_KEY, "fetched_at", P.triage_label(F.col("http_status"), F.col("body")).alias("label"))
    pages = labelled.groupBy("seller_id", *P.PAGE_KEY).agg(F.max_by("label", "fetched_at").alias("label"))
    runs = pages.groupBy("seller_id", "run_id").agg(F.max(F.col("label") == BLOCKED).alias("blocked"))
    return runs.groupBy("seller_id").agg(F.max(F.struct("run_id", "blocked")).alias("run")).select("seller_id", "run.*")


def plan(order_pages: DataFrame, period_lists: DataFrame, report_files: DataFrame,
         group: str = B.DEFAULT_GROUP, document_type: str = B.DEFAULT_DOCUMENT_TYPE) -> DataFrame:
    """One decision per seller: ``source``, and the ``action`` to take next.

    Only a policy block switches to the billing report; other failures are retried by the
    next sync.  A billing report needs a period; if a file for it has landed, it is used."""
    periods = BS.pending(period_lists, report_files).filter(
        (F.col("billing_group") == group) & (F.col("document_type") == document_type)).select("seller_id", "period_key", "has_file")
    blocked = F.col("blocked")
    period = F.when(blocked, F.col("period_key"))
    action = (F.when(~blocked, "sync_orders").when(F.col("period_key").isNull(), "no_period")
              .when(F.col("has_file"), "use_report").otherwise("request_report"))
    return latest_runs(order_pages).join(periods, "seller_id", "left").select(
        "seller_id", "run_id", F.when(blocked, "billing").otherwise("orders").alias("source"), period.alias("period_key"), action.alias("action"))
