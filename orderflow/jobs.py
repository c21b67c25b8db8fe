"""Ready-to-run jobs over a data folder.

Every function takes a SparkSession and the folder holding the landed and
stored tables (``{name}.parquet`` each) and returns a DataFrame.  Jobs that
must write (syncs, exports, streams) write new snapshot folders below the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions import clean as C
from orderflow.functions import json as J
from orderflow.operators import billing as B
from orderflow.operators import browse as BR
from orderflow.operators import items as I
from orderflow.operators import ledger as L
from orderflow.operators import merge as MG
from orderflow.operators import monitoring as M
from orderflow.operators import orders as O
from orderflow.operators import pages as P
from orderflow.operators import sellers as S
from orderflow.operators import tokens as TK
from orderflow.plans import billing_sync as BS
from orderflow.plans import ledger_sync as LS
from orderflow.plans import order_sync as SYNC
from orderflow.plans import search_replay as SR
from orderflow.plans import token_sync as TS
from orderflow.schemas import ARRIVAL
from orderflow.session import AS_OF, checkpointed, fresh_dir, prepare
from orderflow.sources import csv_export as CSV
from orderflow.sources import report_files as R
from orderflow.sources.landed import Landed
from orderflow.streaming import ledger_streams as LST
from orderflow.streaming import orders_stream as OS
from orderflow.streaming import snapshots as SN

# Default cutoff of the incremental upsert jobs: runs that started on or after it
# form the batch.
UPSERT_CUTOFF = _dt.datetime(2026, 2, 5, 0, 0, 0)


def _tables(spark: SparkSession, data_dir: str) -> Landed:
    prepare(spark)
    return Landed(spark, data_dir)


def _elements(t: Landed) -> DataFrame:
    return P.elements(t.order_pages)


def _accepted(t: Landed, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return O.accepted(O.typed(_elements(t), as_of))


# ---------------------------------------------------------------- pages & orders


def order_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order element of each usable search page, with its position."""
    return P.flatten(_tables(spark, data_dir).order_pages)


def orders_normalize(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Accepted order elements as typed order rows with their arrival key."""
    return O.normalize(_elements(_tables(spark, data_dir)), as_of)


def orders_rejects(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Order elements the sync drops, with the first failing rule."""
    return O.rejects(_elements(_tables(spark, data_dir)), as_of)


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pack id alias pair of every object element, first-truthy rule."""
    return O.pack_aliases(_elements(_tables(spark, data_dir)))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three date fields of every object element as UTC timestamps."""
    return O.date_fields(_elements(_tables(spark, data_dir)))


def raw_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact JSON audit copy of every element."""
    return O.archive(_elements(_tables(spark, data_dir)))


def _object_lines(t: Landed) -> DataFrame:
    """Object line elements of object order elements (any order, accepted or not)."""
    e = _elements(t).filter(J.is_object("e"))
    return e.select(
        *ARRIVAL, F.posexplode(J.as_array(J.member("e", "$.order_items"))).alias("item_pos", "oi")
    ).filter(J.is_object("oi"))


def clean_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three money fields of every line element as decimal(18,2)."""
    lines = _object_lines(_tables(spark, data_dir))
    return lines.select(
        *ARRIVAL, "item_pos",
        *[C.money(J.member("oi", f"$.{c}")).alias(c) for c in ("unit_price", "full_unit_price", "sale_fee")],
    )


def clean_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line quantities under the strict, defaulted and lenient integer rules."""
    lines = _object_lines(_tables(spark, data_dir))
    q = J.member("oi", "$.quantity")
    return lines.select(
        *ARRIVAL, "item_pos",
        F.when(q.isNotNull(), J.compact(q)).alias("raw"),
        C.strict_integer(q).alias("strict"),
        C.defaulted_integer(q).alias("defaulted"),
        C.lenient_integer(q).alias("lenient"),
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order times as search-bound strings and compact file stamps."""
    orders = _tables(spark, data_dir).synced_orders
    return orders.select(
        "order_id",
        C.api_bound("date_created").alias("api_created"),
        C.file_stamp("last_updated").alias("stamp_updated"),
    )


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct seller reference of profiles and grants, cleaned to a seller id."""
    t = _tables(spark, data_dir)
    refs = t.seller_profiles.select("seller_ref").unionByName(t.token_grants.select("seller_ref")).distinct()
    return S.clean_refs(refs)


# ---------------------------------------------------------------- lines


def order_items_explode(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Typed lines of each accepted element's own order_items array."""
    return I.loadable(I.search_lines(_accepted(_tables(spark, data_dir), as_of)))


def detail_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest landed detail response per order, marked usable or not."""
    return I.detail_latest(_tables(spark, data_dir).order_details)


def order_detail_backfill(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Lines of elements delivered without items, from the order's latest detail."""
    t = _tables(spark, data_dir)
    return I.loadable(I.backfill_lines(_accepted(t, as_of), I.detail_latest(t.order_details)))


def _all_lines(t: Landed, as_of: _dt.datetime = AS_OF) -> DataFrame:
    accepted = _accepted(t, as_of)
    return I.order_lines(accepted, I.detail_latest(t.order_details))


def order_items_rejects(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Lines whose variation id is present but not an integer, quarantined."""
    return I.quarantined(_all_lines(_tables(spark, data_dir), as_of))


def backfill_currency_conflicts(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Backfilled lines whose currency differs from their order header's."""
    t = _tables(spark, data_dir)
    accepted = _accepted(t, as_of)
    lines = I.loadable(I.backfill_lines(accepted, I.detail_latest(t.order_details)))
    headers = accepted.select(*ARRIVAL, F.col("currency_id").alias("header_currency"))
    return (
        lines.join(headers, ARRIVAL)
        .filter(~F.col("currency_id").eqNullSafe(F.col("header_currency")))
        .select(*I.LINE_KEY, "order_id", "header_currency", F.col("currency_id").alias("line_currency"))
    )


# ---------------------------------------------------------------- collapse & merge


def batch_collapse(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """All deliveries of each order collapsed in arrival order."""
    normalized = O.normalize(_elements(_tables(spark, data_dir)), as_of)
    return SYNC.collapse_orders(normalized)


def item_batch_collapse(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Search and backfilled lines collapsed per (order, item, variation)."""
    return SYNC.collapse_lines(I.loadable(_all_lines(_tables(spark, data_dir), as_of)))


def _pages_since(t: Landed, cutoff: _dt.datetime) -> DataFrame:
    """Pages of the runs started since ``cutoff``.

    Such a run has no earlier page, so the scan skips older row groups."""
    start = F.lit(cutoff).cast("timestamp_ntz")
    runs = P.run_starts(t.order_pages).filter(F.col("run_started_at") >= start).select("run_id")
    recent = t.order_pages.filter((F.col("fetched_at") >= start) | F.col("fetched_at").isNull())
    return recent.join(runs, "run_id", "left_semi")


def orders_upsert(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = UPSERT_CUTOFF, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """Orders of the runs started since ``cutoff``, merged into the stored orders."""
    t = _tables(spark, data_dir)
    normalized = O.normalize(P.elements(_pages_since(t, cutoff)), as_of)
    batch = SYNC.collapse_orders(normalized).drop("first_arrival", "last_arrival", "deliveries")
    return SYNC.merge_orders(t.synced_orders, batch, as_of)


def order_items_upsert(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = UPSERT_CUTOFF, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """Lines of the runs started since ``cutoff``, merged into the stored lines."""
    t = _tables(spark, data_dir)
    accepted = O.accepted(O.typed(P.elements(_pages_since(t, cutoff)), as_of))
    details = I.detail_latest(t.order_details)
    lines = I.loadable(I.order_lines(accepted, details))
    return SYNC.merge_lines(t.synced_order_items, SYNC.collapse_lines(lines), as_of)


def next_orders(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The next stored orders table, computed without writing it."""
    t = _tables(spark, data_dir)
    batch = SYNC.order_batch(t.order_pages, t.order_details, as_of)
    return SYNC.next_orders(t.synced_orders, batch, as_of)


def recent_orders(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Orders of the next orders table created in the seven days up to ``as_of``."""
    orders = next_orders(spark, data_dir, as_of)
    start = as_of - _dt.timedelta(days=7)
    return orders.filter(
        F.col("date_created").between(F.lit(start).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))
    ).select("order_id", "seller_id", "buyer_id", "status", "total_amount", "date_created")


def orders_trailing_window(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF, sellers: list[int] | None = None
) -> DataFrame:
    """Stored orders of the given sellers created in [as_of - 7 days, as_of]."""
    orders = _tables(spark, data_dir).synced_orders
    start = as_of - _dt.timedelta(days=7)
    cond = F.col("date_created").between(F.lit(start).cast("timestamp_ntz"), F.lit(as_of).cast("timestamp_ntz"))
    if sellers is not None:
        cond = cond & F.col("seller_id").isin(list(sellers))
    return orders.filter(cond)


def orders_sync(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Run the whole order sync, writing every next table; returns the next orders."""
    out = _run_sync(spark, data_dir, as_of)
    return spark.read.schema(schemas.ORDERS).parquet(out.orders)


def orders_sync_items(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sync the order lines alone; returns their next table."""
    t = _tables(spark, data_dir)
    path = SYNC.sync_items(spark, t.order_pages, t.order_details, t.synced_order_items, as_of)
    return spark.read.schema(schemas.ORDER_ITEMS).parquet(path)


def orders_sync_sellers(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Sync the sellers alone; returns their next table (narrow form)."""
    path = f"{fresh_dir(spark, 'sellers-sync')}/sellers"
    S.sync_sellers(_tables(spark, data_dir).seller_profiles).write.parquet(path)
    return spark.read.parquet(path)


def _run_sync(spark: SparkSession, data_dir: str, as_of: _dt.datetime) -> SYNC.SyncOutput:
    t = _tables(spark, data_dir)
    return SYNC.run_sync(
        spark, t.order_pages, t.order_details, t.seller_profiles, t.synced_orders, t.synced_order_items, as_of
    )


# ---------------------------------------------------------------- sellers


def sellers_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed profiles with a valid seller reference, typed in the wide form."""
    return S.normalize(_tables(spark, data_dir).seller_profiles)


def sellers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles applied as successive upserts; narrow profiles keep names and country."""
    return S.upsert_narrow(S.normalize(_tables(spark, data_dir).seller_profiles))


def sellers_upsert_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles applied as wide upserts: the last profile sets all seven columns."""
    return S.upsert_wide(S.normalize(_tables(spark, data_dir).seller_profiles))


# ---------------------------------------------------------------- triage


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label for every distinct landed search and detail response."""
    t = _tables(spark, data_dir)
    return P.triage(t.order_pages, t.order_details)


# ---------------------------------------------------------------- monitoring


def _normalized(t: Landed, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return O.normalize(_elements(t), as_of)


def landed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed more than once, identical in every column, per landed table."""
    t = _tables(spark, data_dir)
    names = ["order_pages", "order_details", "seller_profiles", "period_lists", "token_grants", "issued_keys"]
    out = None
    for name in names:
        stats = M.duplicate_stats(name, getattr(t, name))
        out = stats if out is None else out.unionByName(stats)
    return out


def unparsable_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses whose body is not one JSON document."""
    t = _tables(spark, data_dir)
    pages = t.order_pages
    periods = t.period_lists
    parts = [
        M.unparsable("order_pages", pages, P.page_ref(pages), F.col("http_status")),
        M.unparsable("order_details", t.order_details, F.col("order_id").cast("string"), F.col("http_status")),
        M.unparsable("seller_profiles", t.seller_profiles, F.col("seller_ref")),
        M.unparsable(
            "period_lists", periods,
            F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["seller_id", "billing_group", "document_type"]]),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered more than once and how their status moved."""
    return M.redeliveries(_normalized(_tables(spark, data_dir)))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders where the last arrival keeps an older state than one already delivered."""
    return M.stale_overwrites(_normalized(_tables(spark, data_dir)))


def reject_summary(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Rejected orders and lines per seller and reason."""
    t = _tables(spark, data_dir)
    # Three branches read the typed elements; they are parsed once and checkpointed.
    typed = checkpointed(O.typed(_elements(t), as_of).drop("e"))
    order_rejects = typed.filter(F.col("reject_reason").isNotNull())
    accepted = O.accepted(typed)
    lines = I.order_lines(accepted, I.detail_latest(t.order_details))
    bad = lines.filter("bad_variation").select(*ARRIVAL).join(accepted.select(*ARRIVAL, "seller_id"), ARRIVAL)
    return M.reject_summary(order_rejects, bad)


def backfill_misses(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Accepted deliveries left with no lines, and why the backfill could not help."""
    t = _tables(spark, data_dir)
    # The accepted elements feed both the lines and the misses; parsed once.
    accepted = checkpointed(O.accepted(O.typed(_elements(t), as_of)).drop("e"))
    details = I.detail_latest(t.order_details)
    lines = I.loadable(I.order_lines(accepted, details))
    return M.backfill_misses(accepted, lines, details, t.order_details)


def detail_fetch_plan(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Detail lookups each run must make, and whether they landed."""
    t = _tables(spark, data_dir)
    return M.detail_fetch_plan(_accepted(t, as_of), t.order_pages, t.order_details)


def order_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected search pages per slice and the offsets still missing."""
    return M.page_plan(_tables(spark, data_dir).order_pages)


def sync_run_status(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Pages, elements, accepted, rejected and the first failure of every run."""
    t = _tables(spark, data_dir)
    return M.run_status(t.order_pages, O.typed(_elements(t), as_of))


def order_call_budget(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Remote calls each run needed: search pages plus detail lookups."""
    t = _tables(spark, data_dir)
    return M.call_budget(t.order_pages, _accepted(t, as_of))


def search_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's seven-day search window as the bound strings sent to the search."""
    return M.window_bounds(_tables(spark, data_dir).order_pages)


def order_volume_approx(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Approximate distinct orders per seller, exact deliveries."""
    return M.volume_estimate(_normalized(_tables(spark, data_dir), as_of))


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-creation intervals no complete run covered, per seller."""
    return M.coverage_gaps(_tables(spark, data_dir).order_pages)


def orders_replay_runs(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The orders table as merging one run at a time in run order would leave it.

    Merging runs in order equals one merge of all arrivals collapsed in arrival
    order, so this is a single set-based merge; each order's synced_at is the
    as_of (latest page fetch) of the last run that delivered it."""
    t = _tables(spark, data_dir)
    run_as_of = t.order_pages.groupBy("run_id").agg(F.max("fetched_at").alias("_run_as_of"))
    batch = SYNC.collapse_orders(_normalized(t, as_of))
    batch = batch.join(run_as_of, batch["last_arrival"] == run_as_of["run_id"], "left").select(
        *O.ORDER_ROW, F.col("_run_as_of").alias("synced_at")
    )
    return MG.merge(t.synced_orders, batch, keys=["order_id"], columns=schemas.ORDER_COLUMNS, keep=O.INSERT_ONLY)


# ---------------------------------------------------------------- billing


def billing_periods_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked row per billing-period element of every parsable period response."""
    return B.unwrap(_tables(spark, data_dir).period_lists)


def latest_billing_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest billing period per seller, group and document type, or the error."""
    return B.latest_period(_tables(spark, data_dir).period_lists)


def report_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format, byte count and canonical safe name of every landed report file."""
    return R.manifest(_tables(spark, data_dir).report_files).select("path", "format", "bytes", "file_name")


def report_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed report files that claim to be CSV but hold a ZIP archive or a PDF document."""
    return R.quarantined(_tables(spark, data_dir).report_files)


def report_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the landed CSV billing reports with their file path and line number."""
    return R.csv_scan(_tables(spark, data_dir).report_files)


def billing_report_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each chosen latest billing period already has a landed report file."""
    t = _tables(spark, data_dir)
    return BS.pending(t.period_lists, t.report_files)


def billing_report_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the billing report job; returns the loaded CSV rows of the chosen periods."""
    t = _tables(spark, data_dir)
    out = BS.run(spark, t.period_lists, t.report_files)
    return spark.read.parquet(out.rows)


# ---------------------------------------------------------------- login keys


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key ledger after appending the issued keys as hashes."""
    t = _tables(spark, data_dir)
    ledger, _ = L.append_keys(t.state_ledger, t.issued_keys)
    return ledger


def single_use_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every login-key redemption attempt."""
    t = _tables(spark, data_dir)
    ledger, _ = L.append_keys(t.state_ledger, t.issued_keys)
    return L.redeem(t.attempts, ledger)


def _synced_ledger(t: Landed) -> DataFrame:
    ledger, _ = L.append_keys(t.state_ledger, t.issued_keys)
    return L.apply_redemptions(ledger, L.redeem(t.attempts, ledger))


def state_ledger_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key ledger job, writing the next ledger; returns it."""
    t = _tables(spark, data_dir)
    out = LS.run(spark, t.state_ledger, t.issued_keys, t.attempts)
    return spark.read.schema(schemas.STATE_LEDGER).parquet(out.ledger)


def retention_purge(
    spark: SparkSession, data_dir: str, max_age_days: int = L.DEFAULT_MAX_AGE_DAYS, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """Drop keys used or expired more than N days ago from the synced ledger; writes and returns the kept one."""
    path = fresh_dir(spark, "purged-ledger")
    L.purge(_synced_ledger(_tables(spark, data_dir)), as_of, max_age_days).write.parquet(path)
    return spark.read.schema(schemas.STATE_LEDGER).parquet(path)


def retention_purge_count(
    spark: SparkSession, data_dir: str, max_age_days: int = L.DEFAULT_MAX_AGE_DAYS, as_of: _dt.datetime = AS_OF
) -> DataFrame:
    """How many ledger rows the retention purge removes and keeps."""
    return L.purge_count(_synced_ledger(_tables(spark, data_dir)), as_of, max_age_days)


# ---------------------------------------------------------------- tokens


def token_expiry_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid grants with the bundle-form expiry."""
    return TK.bundle_expiry(_tables(spark, data_dir).token_grants)


def token_expiry_service_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid grants with the login service's expiry."""
    return TK.service_expiry(_tables(spark, data_dir).token_grants)


def token_grant_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants that cannot be stored, with the reason."""
    return TK.rejects(_tables(spark, data_dir).token_grants)


def token_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants merged in the bundle form: first obtain time kept, revocation cleared."""
    t = _tables(spark, data_dir)
    return TK.upsert(t.token_ledger, TK.bundle_expiry(t.token_grants), clear_revocation=True)


def token_ledger_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grants applied as refreshes of sellers already in the ledger."""
    t = _tables(spark, data_dir)
    return TK.upsert(t.token_ledger, TK.service_expiry(t.token_grants), clear_revocation=False, insert=False)


def _next_token_ledger(t: Landed) -> DataFrame:
    return TK.upsert(t.token_ledger, TK.service_expiry(t.token_grants), clear_revocation=False)


def token_ledger_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the token ledger job, writing rejects and the next ledger; returns it."""
    t = _tables(spark, data_dir)
    out = TS.run(spark, t.token_ledger, t.token_grants)
    return spark.read.schema(schemas.TOKEN_LEDGER).parquet(out.ledger)


def token_freshness(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every syncing seller's API access labelled valid, needs_refresh or not_connected."""
    t = _tables(spark, data_dir)
    return TK.freshness(t.order_pages.select("seller_id"), _next_token_ledger(t), as_of)


# ---------------------------------------------------------------- browsing


def _catalog(spark: SparkSession, data_dir: str) -> BR.TableCatalog:
    prepare(spark)
    return BR.TableCatalog(spark, {BR.DEFAULT_NAMESPACE: data_dir})


def table_scan(spark: SparkSession, data_dir: str, namespace: str = BR.DEFAULT_NAMESPACE,
               table: str = "synced_orders") -> DataFrame:
    """Every row of one named stored table, after the name checks."""
    return _catalog(spark, data_dir).scan(namespace, table)


def table_page(spark: SparkSession, data_dir: str, table: str = "synced_orders", page: int = 1,
               limit: int = BR.DEFAULT_LIMIT, namespace: str = BR.DEFAULT_NAMESPACE) -> DataFrame:
    """One numbered page of a stored table in unique-key order."""
    return _catalog(spark, data_dir).page(namespace, table, page, limit)


def csv_export(spark: SparkSession, data_dir: str, table: str = "synced_orders",
               namespace: str = BR.DEFAULT_NAMESPACE) -> DataFrame:
    """Export a whole stored table as CSV files; returns the files read back as text."""
    df = _catalog(spark, data_dir).scan(namespace, table)
    folder = fresh_dir(spark, f"csv-export-{table}")
    CSV.write_csv(df, folder)
    return CSV.read_back(spark, folder, df.columns)


def table_page_export(spark: SparkSession, data_dir: str, table: str = "synced_orders", page: int = 1,
                      limit: int = BR.DEFAULT_LIMIT, namespace: str = BR.DEFAULT_NAMESPACE) -> DataFrame:
    """Save one page of a table as '{namespace}.{table}.page{page}.csv'; returns its lines."""
    df = _catalog(spark, data_dir).page(namespace, table, page, limit)
    folder = fresh_dir(spark, f"page-export-{table}")
    CSV.write_csv(df, folder, single_file=True)
    name = f"{namespace}.{table}.page{page}.csv"
    path = CSV.single_csv_file(spark, folder, name)
    return CSV.file_lines(spark, path, name)


# ---------------------------------------------------------------- streams


def orders_sync_stream(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply landed pages as a stream; returns the orders table after all of them."""
    t = _tables(spark, data_dir)
    out = OS.new_output(spark)
    stream = SN.stream_table(spark, data_dir, "order_pages", max_files_per_trigger)
    OS.run(spark, stream, t.order_details, t.seller_profiles, t.synced_orders, t.synced_order_items, out, as_of)
    return OS.current_orders(spark, out, t.synced_orders)


def response_triage_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running response counts per seller, day and triage label over streamed pages."""
    prepare(spark)
    root = fresh_dir(spark, "response-triage-stream")
    stream = SN.stream_table(spark, data_dir, "order_pages", max_files_per_trigger)
    LST.triage_counts(spark, stream, f"{root}/counts", f"{root}/_checkpoint")
    return LST.latest_or(spark, f"{root}/counts", LST.TRIAGE_COUNTS, spark.createDataFrame([], LST.TRIAGE_COUNTS))


def single_use_redemption_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Redemption outcomes decided as attempts stream in; returns every decision."""
    t = _tables(spark, data_dir)
    root = fresh_dir(spark, "redemption-stream")
    ledger, _ = L.append_keys(t.state_ledger, t.issued_keys)
    ledger.write.parquet(f"{root}/_ledger_start")
    start = spark.read.schema(schemas.STATE_LEDGER).parquet(f"{root}/_ledger_start")
    stream = SN.stream_table(spark, data_dir, "attempts", max_files_per_trigger)
    LST.redemptions(spark, stream, start, root, f"{root}/_checkpoint")
    return LST.latest_or(spark, f"{root}/outcomes", LST.OUTCOMES, spark.createDataFrame([], LST.OUTCOMES))


def token_ledger_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The token ledger kept current from streamed grants; returns the final ledger."""
    t = _tables(spark, data_dir)
    root = fresh_dir(spark, "token-ledger-stream")
    stream = SN.stream_table(spark, data_dir, "token_grants", max_files_per_trigger)
    LST.token_ledger(spark, stream, t.token_ledger, root, f"{root}/_checkpoint")
    return LST.latest_or(spark, f"{root}/ledger", schemas.TOKEN_LEDGER, t.token_ledger)


# ---------------------------------------------------------------- sources


def order_search_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of the landed search responses, read through the order search source.

    A failed page gives one row without an element."""
    rows = SR.read_landed(spark, _tables(spark, data_dir).order_pages)
    return rows.filter(F.col("stop").isNull()).drop("stop", "pages_read", "orders", "unread_offsets")


def order_search_source_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each landed slice of the order search stopped, against the pages that its total calls for."""
    return SR.replay(spark, _tables(spark, data_dir).order_pages)
