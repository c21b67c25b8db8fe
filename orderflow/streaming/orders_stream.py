"""The order sync applied incrementally to newly landed search pages.

The elements of the latest copy of every page, the pages and the next tables are kept in
buckets of orders.  A micro-batch adds the elements of the pages that it brings, withdraws
those of copies that lost to another, and works out the next tables again in the buckets
that these touch.  So neither the order in which pages land nor their split into
micro-batches matters, and a micro-batch costs what it changes, not what has landed before.

Elements are written once, as they are parsed, to their buckets' folders.  Only a bucket
with withdrawn elements, or one in many parts, is written again.

Neighbouring order ids share a bucket.  Ids grow with time and the search returns recent
orders, so a micro-batch touches few buckets of a long history.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.operators import items as I
from orderflow.operators import merge as M
from orderflow.operators import orders as O
from orderflow.operators import pages as P
from orderflow.operators import sellers as S
from orderflow.plans import order_sync as SYNC
from orderflow.schemas import ARRIVAL, ITEM_COLUMNS, ORDER_COLUMNS
from orderflow.session import AS_OF, fresh_dir, prepare
from orderflow.streaming import snapshots as SN
from orderflow.streaming.buckets import BucketedTables

BUCKETS = 32  # of orders; for billions of them take thousands
PAGE_TYPES = [("run_id", "bigint"), ("slice", "int"), ("page_offset", "int")]
PARTS = 16  # of a bucket's elements, after which they are put together
NO_BUCKET = -1  # of rejected elements and empty pages
STORED = -1  # the epoch that holds the stored tables from before the stream


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.UTC).replace(tzinfo=None, microsecond=0)


@dataclass
class Layout:
    """How orders are dealt to buckets: ``span`` neighbouring ids to one, then to the next, round and round."""

    buckets: int
    span: int

    def of_order(self) -> Column:
        return F.expr(f"CAST(pmod(order_id DIV {self.span}L, {self.buckets}) AS INT)").alias("bucket")

    def of_page(self) -> Column:
        """Pages are kept by run, since a run's pages land together."""
        return F.pmod(F.coalesce("page.run_id", F.lit(0)), F.lit(self.buckets)).cast("int").alias("bucket")


def start(spark: SparkSession, out: StreamOutput, synced_orders: DataFrame, synced_items: DataFrame, buckets: int) -> Layout:
    """Deal the stored tables to buckets when the stream first runs; later runs keep that layout."""
    tables = BucketedTables(spark, out.root)
    path = out.path("_layout")
    if not tables.started:
        low, high = synced_orders.agg(F.percentile_approx("order_id", [0.05, 0.95])).first()[0] or (0, 0)
        layout = Layout(buckets, max(1, (high - low) // buckets))
        spark.createDataFrame([layout]).coalesce(1).write.mode("overwrite").parquet(path)
        lines = synced_items.dropDuplicates(SYNC.ITEM_KEY)
        SYNC.together(
            lambda: tables.deal("orders", synced_orders.select(*ORDER_COLUMNS, layout.of_order()), STORED),
            lambda: tables.write("order_items", lines.select(*ITEM_COLUMNS, layout.of_order()), STORED),
        )
        tables.add("orders", STORED)
        tables.commit(STORED)
    return Layout(**spark.read.parquet(path).first().asDict())


def merged_pages(known: DataFrame, landed: DataFrame, epoch: int) -> DataFrame:
    """The latest copy of every page, with the buckets of its orders and of those on the copy that it last won against.

    ``landed`` is the epoch that last brought a copy and ``copied`` the one that brought the latest; of equally late copies the last one counts."""
    new = landed.groupBy("page").agg(
        F.max("fetched_at").alias("new_fetched_at"), F.collect_set(F.when(F.col("bucket") != NO_BUCKET, F.col("bucket"))).alias("new_buckets"),
        F.lit(epoch).alias("new_landed"))
    both = known.join(new, "page", "full")
    wins = F.coalesce(F.col("new_fetched_at") >= F.col("fetched_at"), F.col("fetched_at").isNull())
    pick = lambda mine, other: F.when(F.col("wins"), mine).otherwise(F.col(other)).alias(other)
    loser = F.when(F.col("wins"), F.coalesce("buckets", F.array().cast("array<int>"))).when(F.col("new_landed").isNotNull(), F.col("new_buckets"))
    return both.withColumn("wins", wins).select(
        "page", pick(F.col("new_fetched_at"), "fetched_at"), pick(F.lit(epoch), "copied"), pick(F.col("new_buckets"), "buckets"),
        F.coalesce(loser, "replaced").alias("replaced"), F.coalesce("new_landed", "landed").alias("landed"))


def _fingerprint(columns: list[str]) -> Column:
    """A hash of a row's values; hashing skips nulls, so where they stand is hashed as well."""
    values = [c for c in columns if c != "synced_at"]
    return F.xxhash64(*values, *[F.col(c).isNull() for c in values])


BEFORE = ["_before", "_before_at"]


def with_earlier_times(batch: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """``batch`` with the fingerprint and the ``synced_at`` of each key's row in ``before``.

    Whole rows need not move for the comparison, and the batch stays partitioned for its merge."""
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys], _fingerprint(before.columns).alias("_before"), F.col("synced_at").alias("_before_at"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) if k == "variation_id" else F.col(k) == F.col(f"_{k}") for k in keys])
    return batch.join(old, same_key, "left").select(*batch.columns, *BEFORE)


def unchanged_keep_their_time(merged: DataFrame) -> DataFrame:
    """``merged`` with the earlier ``synced_at`` on rows that are otherwise the same as before."""
    columns = [c for c in merged.columns if c not in BEFORE]
    at = F.when(_fingerprint(columns) == F.col("_before"), F.col("_before_at")).otherwise(F.col("synced_at")).alias("synced_at")
    return merged.select(*[at if c == "synced_at" else c for c in columns])


def elements_in(tables: BucketedTables, like: DataFrame, buckets: set[int]) -> DataFrame:
    """The accepted elements in ``buckets``: those put together and those landed since."""
    return tables.read("_elements", like, buckets).unionByName(tables.read("_landed", like, buckets))


@dataclass
class StreamOutput:
    root: str
    checkpoint: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def run(spark: SparkSession, pages_stream: DataFrame, order_details: DataFrame, seller_profiles: DataFrame,
        synced_orders: DataFrame, synced_items: DataFrame, out: StreamOutput, as_of: _dt.datetime = AS_OF,
        buckets: int = BUCKETS) -> StreamOutput:
    """Apply every available landed page; resumable from ``out.checkpoint``.

    The stored tables and ``buckets`` count when the stream first runs."""
    prepare(spark)
    layout = start(spark, out, synced_orders, synced_items, buckets)
    page = F.struct(*P.PAGE_KEY).alias("page")
    none = spark.createDataFrame([], f"page struct<{', '.join(f'{c}: {t}' for c, t in PAGE_TYPES)}>, fetched_at timestamp_ntz, "
                                     "copied int, buckets array<int>, replaced array<int>, landed int")

    def handle(batch: DataFrame, epoch: int) -> None:
        now, tables = _now(), BucketedTables(spark, out.root, epoch)
        # A page without elements counts as well, since it may replace an earlier copy.
        bucket = F.when(F.col("reject_reason").isNull(), layout.of_order()).otherwise(NO_BUCKET).alias("bucket")
        typed = O.typed(P.elements(batch, keep_empty=True), as_of).drop("e").select("*", page, bucket)
        SYNC.together(
            lambda: tables.deal("_landed", typed, epoch),
            lambda: SN.write_epoch(S.sync_sellers(seller_profiles), out.path("sellers"), epoch),
        )
        landed = spark.read.schema(typed.schema).parquet(SN.epoch_path(out.path("_landed"), epoch))

        runs = [r[0] for r in landed.select(layout.of_page()).distinct().collect()]
        pages = merged_pages(tables.read("_pages", none, runs), landed, epoch)
        tables.write("_pages", pages.select("*", layout.of_page()), epoch, runs)
        brought = tables.read("_pages", none, runs).filter(F.col("landed") == epoch)
        latest = brought.filter(F.col("copied") == epoch)
        withdrawn = {r[0] for r in brought.select(F.explode("replaced")).distinct().collect()}
        touched = withdrawn | {r[0] for r in latest.select(F.explode("buckets")).distinct().collect()}

        like = landed.drop("bucket")
        rewritten = withdrawn | {b for b in touched if len(tables.parts.get(("_landed", b), [])) >= PARTS}
        if rewritten:
            kept = elements_in(tables, like, rewritten).join(latest, "page", "left_anti")
            new = landed.filter(F.col("bucket").isin(rewritten)).drop("bucket").join(latest, "page", "left_semi")
            tables.write("_elements", kept.unionByName(new).select("*", layout.of_order()), epoch, rewritten)
            tables.forget("_landed", rewritten)
        tables.add("_landed", epoch, touched - rewritten)
        accepted = elements_in(tables, like, touched)

        def replace(name: str, merged: DataFrame) -> None:
            tables.write(name, unchanged_keep_their_time(merged).select("*", layout.of_order()), epoch, touched)

        def write_orders() -> None:
            stored, before = tables.read("orders", synced_orders, touched, STORED), tables.read("orders", synced_orders, touched)
            new = with_earlier_times(SYNC.collapse_orders(accepted), before, ["order_id"])
            replace("orders", SYNC.merge_orders(stored, new, now, carry=BEFORE))

        def write_lines() -> None:
            details = I.detail_latest(order_details.filter(layout.of_order().isin(touched)))
            SN.write_epoch(I.order_lines(accepted, details), out.path("_lines"), epoch)
            lines = spark.read.parquet(SN.epoch_path(out.path("_lines"), epoch))
            SN.write_epoch(I.quarantined(lines.select("*", page).join(latest, "page", "left_semi")), out.path("line_rejects"), epoch)
            stored, before = tables.read("order_items", synced_items, touched, STORED), tables.read("order_items", synced_items, touched)
            new = with_earlier_times(SYNC.collapse_lines(I.loadable(lines)), before, SYNC.ITEM_KEY)
            replace("order_items", SYNC.merge_distinct_lines(stored, new, now, carry=BEFORE))

        def write_rejects() -> None:
            rejected = landed.filter(F.col("pos").isNotNull() & F.col("reject_reason").isNotNull())
            SN.write_epoch(rejected.select(*ARRIVAL, "seller_id", "reject_reason", "raw_json"), out.path("order_rejects"), epoch)

        SYNC.together(write_orders, write_lines, write_rejects)
        tables.commit(epoch)

    SN.run_available(pages_stream, handle, out.checkpoint)
    return out


def new_output(spark: SparkSession) -> StreamOutput:
    root = fresh_dir(spark, "orders-sync-stream")
    return StreamOutput(root=root, checkpoint=f"{root}/_checkpoint")


def current_orders(spark: SparkSession, out: StreamOutput, synced_orders: DataFrame) -> DataFrame:
    """The orders table after the last micro-batch."""
    return BucketedTables(spark, out.root).read("orders", synced_orders)


def current_items(spark: SparkSession, out: StreamOutput, synced_items: DataFrame) -> DataFrame:
    """The order lines table after the last micro-batch."""
    return BucketedTables(spark, out.root).read("order_items", synced_items)
