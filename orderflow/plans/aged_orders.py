"""Open orders that the order search no longer returns, brought up to date from their details.

The search looks seven days back, so later changes of an older order show only in its detail.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import items as I
from orderflow.operators import merge as M
from orderflow.operators import orders as O
from orderflow.schemas import ORDER_COLUMNS
from orderflow.session import AS_OF, fresh_dir

SEARCHED_DAYS = 7
KEPT = [*O.INSERT_ONLY, "date_created"]
TAKEN = [c for c in O.OVERWRITTEN if c != "date_created"]


def aged(orders: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Orders without a closing date that were created before the searched days."""
    start = F.lit(as_of - _dt.timedelta(days=SEARCHED_DAYS)).cast("timestamp_ntz")
    return orders.filter((F.col("date_created") < start) & F.col("date_closed").isNull())


def refreshed(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """``orders`` with the columns ``TAKEN`` from their latest detail where that is newer (``refreshed``)."""
    documents = I.latest_documents(order_details).select("order_id", F.struct(*O.document_fields("detail", TAKEN)).alias("_new"))
    updated, known = F.col("_new.last_updated"), F.col("last_updated")
    newer = F.coalesce(updated > known, updated.isNotNull() & known.isNull())
    joined = orders.join(documents, "order_id", "left").withColumn("refreshed", newer)
    return joined.select("order_id", *KEPT, "refreshed", *[
        F.when(F.col("refreshed"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in TAKEN])


@dataclass
class RefreshOutput:
    root: str
    aged: str  # every aged order as it is now
    orders: str  # the next orders table
    lookups: str  # orders whose detail must be fetched again


def refresh(spark: SparkSession, orders: DataFrame, order_details: DataFrame, as_of: _dt.datetime = AS_OF,
            out_dir: str | None = None) -> RefreshOutput:
    """Write the next orders table and the lookups to make for orders that are still open."""
    root = out_dir or fresh_dir(spark, "aged-orders")
    out = RefreshOutput(root, f"{root}/aged", f"{root}/orders", f"{root}/lookups")
    refreshed(aged(orders, as_of), order_details).write.mode("errorifexists").parquet(out.aged)
    now = spark.read.parquet(out.aged)
    M.merge(orders, now.filter("refreshed"), keys=["order_id"], columns=ORDER_COLUMNS, keep=KEPT,
            stamp="synced_at", stamp_value=as_of, insert=False).write.mode("errorifexists").parquet(out.orders)
    now.filter("date_closed IS NULL").select("order_id", "seller_id").write.mode("errorifexists").parquet(out.lookups)
    return out
