"""The order sync: landed pages, details and profiles in; next stored tables out.

    pages -> triage -> usable pages -> elements -> typed orders -> rejects
                                                 -> accepted -> collapse -> merge(orders)
    accepted -> search lines + detail backfill -> collapse -> merge(order_items)
    profiles -> sellers (narrow form)

Each next table is written as a new snapshot folder; stored inputs are never
overwritten.  The parsed elements are written once and read back, so the
orders, lines and rejects all reuse one parse of the landed bodies.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import items as I
from orderflow.operators import merge as M
from orderflow.operators import orders as O
from orderflow.operators import pages as P
from orderflow.operators import sellers as S
from orderflow.schemas import ARRIVAL, ITEM_COLUMNS, ORDER_COLUMNS
from orderflow.session import AS_OF, fresh_dir


def collapse_orders(normalized: DataFrame) -> DataFrame:
    """One row per order_id: insert-only ids from the first arrival, the other columns
    from the last, with first/last run and the delivery count."""
    out = M.collapse(
        normalized,
        keys=["order_id"],
        order=ARRIVAL,
        first_cols=O.INSERT_ONLY,
        last_cols=O.OVERWRITTEN,
    )
    return out.select(
        *O.ORDER_ROW,
        F.col("_first_order").alias("first_arrival"),
        F.col("_last_order").alias("last_arrival"),
        F.col("_rows").alias("deliveries"),
    )


def merge_orders(target: DataFrame, batch: DataFrame, as_of: _dt.datetime, carry: Sequence[str] = ()) -> DataFrame:
    """Upsert collapsed orders: matched rows keep the stored ids, take the other ten
    columns from the batch and get ``synced_at = as_of``."""
    return M.merge(
        target, batch, keys=["order_id"], columns=ORDER_COLUMNS, keep=O.INSERT_ONLY,
        stamp="synced_at", stamp_value=as_of, carry=carry,
    )


ITEM_KEY = ["order_id", "item_id", "variation_id"]
ITEM_VALUES = [c for c in I.LINE_ROW if c not in ITEM_KEY]


def collapse_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, item_id, variation_id) -- grouping treats NULL
    variations as equal -- with the last arrival's values, nulls included."""
    out = M.collapse(lines, keys=ITEM_KEY, order=I.LINE_KEY, last_cols=ITEM_VALUES)
    return out.select(*I.LINE_ROW)


def merge_lines(target: DataFrame, batch: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Upsert collapsed lines on the null-safe three-column key; nothing is deleted."""
    return merge_distinct_lines(target.dropDuplicates(ITEM_KEY), batch, as_of)


def merge_distinct_lines(target: DataFrame, batch: DataFrame, as_of: _dt.datetime, carry: Sequence[str] = ()) -> DataFrame:
    """``merge_lines`` into a target that holds every line once."""
    return M.merge(
        target, batch, keys=ITEM_KEY, columns=ITEM_COLUMNS, stamp="synced_at",
        stamp_value=as_of, null_safe=["variation_id"], carry=carry,
    )


@dataclass
class OrderBatch:
    """Everything one sync derives from landed pages and details, before merging."""

    typed: DataFrame
    accepted: DataFrame
    rejects: DataFrame
    lines: DataFrame  # search and backfilled lines, before the variation check

    @property
    def normalized(self) -> DataFrame:
        return self.accepted.select(*ARRIVAL, *O.ORDER_ROW)

    @property
    def loadable_lines(self) -> DataFrame:
        return I.loadable(self.lines)

    @property
    def rejected_lines(self) -> DataFrame:
        return I.quarantined(self.lines)


def order_batch(order_pages: DataFrame, order_details: DataFrame, as_of: _dt.datetime = AS_OF) -> OrderBatch:
    elements = P.elements(order_pages)
    typed = O.typed(elements, as_of)
    accepted = O.accepted(typed)
    details = I.detail_latest(order_details)
    lines = I.order_lines(accepted, details)
    rejects = typed.filter(F.col("reject_reason").isNotNull()).select(
        *ARRIVAL, "seller_id", "reject_reason", "raw_json"
    )
    return OrderBatch(typed=typed, accepted=accepted, rejects=rejects, lines=lines)


def next_orders(synced_orders: DataFrame, batch: OrderBatch, as_of: _dt.datetime = AS_OF) -> DataFrame:
    collapsed = collapse_orders(batch.normalized).drop("first_arrival", "last_arrival", "deliveries")
    return merge_orders(synced_orders, collapsed, as_of)


def next_order_items(synced_items: DataFrame, batch: OrderBatch, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return merge_lines(synced_items, collapse_lines(batch.loadable_lines), as_of)


def orders_after_sync(synced_orders: DataFrame, accepted: DataFrame, columns: list[str]) -> DataFrame:
    """The next orders table, of which only ``order_id`` and ``columns`` are worked out."""
    kept = [c for c in columns if c in O.INSERT_ONLY]
    batch = M.collapse(accepted, keys=["order_id"], order=ARRIVAL, first_cols=kept, last_cols=[c for c in columns if c not in kept])
    return M.merge(synced_orders, batch, keys=["order_id"], columns=["order_id", *columns], keep=kept)


def lines_after_sync(synced_items: DataFrame, loadable_lines: DataFrame, columns: list[str]) -> DataFrame:
    """The next lines table, of which only the key and ``columns`` are worked out."""
    batch = M.collapse(loadable_lines, keys=ITEM_KEY, order=I.LINE_KEY, last_cols=columns)
    return M.merge(synced_items.dropDuplicates(ITEM_KEY), batch, keys=ITEM_KEY, columns=[*ITEM_KEY, *columns], null_safe=["variation_id"])


@dataclass
class SyncOutput:
    """Snapshot folders written by one sync run."""

    root: str
    orders: str
    order_items: str
    sellers: str
    order_rejects: str
    line_rejects: str
    triage: str


def together(*writes) -> None:
    """Run independent write jobs concurrently; Spark schedules their tasks side by
    side, so small stages share the cluster instead of queueing."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def sync_items(spark: SparkSession, order_pages: DataFrame, order_details: DataFrame, synced_items: DataFrame,
               as_of: _dt.datetime = AS_OF) -> str:
    """Write the next lines table and the rejected lines alone; returns the table's folder."""
    root = fresh_dir(spark, "items-sync")
    order_batch(order_pages, order_details, as_of).lines.write.parquet(f"{root}/_lines")
    lines = spark.read.parquet(f"{root}/_lines")
    together(
        lambda: I.quarantined(lines).write.parquet(f"{root}/line_rejects"),
        lambda: merge_lines(synced_items, collapse_lines(I.loadable(lines)), as_of).write.parquet(f"{root}/order_items"),
    )
    return f"{root}/order_items"


def run_sync(
    spark: SparkSession,
    order_pages: DataFrame,
    order_details: DataFrame,
    seller_profiles: DataFrame,
    synced_orders: DataFrame,
    synced_items: DataFrame,
    as_of: _dt.datetime = AS_OF,
    out_dir: str | None = None,
) -> SyncOutput:
    """Run the whole sync and write every next table as a new snapshot.

    The typed elements and the lines are written once and read back: the orders,
    lines and rejects reuse one parse of the landed bodies, and a lost executor
    recomputes from those tables, not from the raw pages.  Writes that do not
    depend on each other run as concurrent jobs."""
    root = out_dir or fresh_dir(spark, "orders-sync")
    out = SyncOutput(
        root=root,
        orders=f"{root}/orders",
        order_items=f"{root}/order_items",
        sellers=f"{root}/sellers",
        order_rejects=f"{root}/order_rejects",
        line_rejects=f"{root}/line_rejects",
        triage=f"{root}/response_triage",
    )
    typed_path = f"{root}/_typed_elements"
    lines_path = f"{root}/_lines"

    def write(df: DataFrame, path: str):
        return lambda: df.write.mode("errorifexists").parquet(path)

    # The element itself is kept as raw_json text; its variant copy is not stored.
    typed_elements = O.typed(P.elements(order_pages), as_of).drop("e")
    together(
        write(P.triage(order_pages, order_details), out.triage),
        write(typed_elements, typed_path),
        write(S.sync_sellers(seller_profiles), out.sellers),
    )
    typed = spark.read.parquet(typed_path)
    accepted = O.accepted(typed)
    details = I.detail_latest(order_details)
    lines = I.order_lines(accepted, details)
    batch = OrderBatch(
        typed=typed,
        accepted=accepted,
        rejects=typed.filter(F.col("reject_reason").isNotNull()).select(
            *ARRIVAL, "seller_id", "reject_reason", "raw_json"
        ),
        lines=lines,
    )
    together(
        write(batch.rejects, out.order_rejects),
        write(lines, lines_path),
        write(next_orders(synced_orders, batch, as_of), out.orders),
    )
    written_lines = spark.read.parquet(lines_path)
    together(
        write(I.quarantined(written_lines), out.line_rejects),
        write(merge_lines(synced_items, collapse_lines(I.loadable(written_lines)), as_of), out.order_items),
    )
    return out
