"""Landed search pages: triage labels, latest copy per page, and one row per order element."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions import json as J
from orderflow.functions import rows as R

PAGE_KEY = ["run_id", "slice", "page_offset"]

# Triage labels, in the order they are tried.
LABELS = ("policy_blocked", "auth", "throttled", "transient", "not_found", "error", "ok")
TRANSIENT_STATUSES = (500, 502, 503, 504)


def triage_label(status: Column, body: Column) -> Column:
    """Label one landed response so an error body never passes as an empty page.

    A 403 whose JSON body says ``blocked_by = "PolicyAgent"`` with a text ``code``
    starting ``PA_`` is ``policy_blocked``; the parse state never changes a label
    otherwise."""
    # Only a 403 body is ever read, so no other landed body is parsed here.
    doc = J.parse(F.when(status == 403, body))
    blocked_by = J.member(doc, "$.blocked_by")
    code = J.member(doc, "$.code")
    policy = (
        J.is_string(blocked_by)
        & (F.try_variant_get(blocked_by, "$", "string") == "PolicyAgent")
        & J.is_string(code)
        & F.try_variant_get(code, "$", "string").startswith("PA_")
    )
    return (
        F.when((status == 403) & F.coalesce(policy, F.lit(False)), F.lit("policy_blocked"))
        .when(status.isin(401, 403), F.lit("auth"))
        .when(status == 429, F.lit("throttled"))
        .when(status.isin(*TRANSIENT_STATUSES), F.lit("transient"))
        .when(status == 404, F.lit("not_found"))
        .when(status >= 400, F.lit("error"))
        .otherwise(F.lit("ok"))
    )


def page_ref(df: DataFrame) -> Column:
    """'seller_id/run_id/slice/page_offset' of a page row."""
    return F.concat_ws(
        "/",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["seller_id", *PAGE_KEY]],
    )


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "fetched_at") -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each key (any one on ties).

    Planned as a top-1 window, which Spark limits per key before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def ok_pages(order_pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body parses, latest landed copy per (run, slice, offset).

    Adds ``doc``, the parsed body (a repeated member name keeps its last value).

    Landed files may be few and large (a whole landing in one row group), so the
    raw pages are shuffled on the page key first and each body is parsed once
    after the shuffle, over all of its partitions.  Parsable copies sort first
    in the per-page window, so its top row is the latest parsable copy."""
    parsed = (
        order_pages.filter(F.col("http_status") == 200)
        .repartition(*PAGE_KEY)
        .select("seller_id", *PAGE_KEY, "fetched_at", J.parse("body").alias("doc"))
    )
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("doc").isNotNull().desc(), F.col("fetched_at").desc())
    return (
        parsed.withColumn("_rank", F.row_number().over(w))
        .filter((F.col("_rank") == 1) & F.col("doc").isNotNull())
        .drop("_rank")
    )


def elements(order_pages: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of each usable page's ``results`` array, with its position.

    With ``keep_empty``, a page without elements gives one row whose pos and e are null.
    Columns: seller_id, run_id, slice, page_offset, fetched_at, pos, e (variant)."""
    pages = ok_pages(order_pages)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return pages.select(
        "seller_id",
        *PAGE_KEY,
        "fetched_at",
        explode(J.as_array(J.member("doc", "$.results"))).alias("pos", "e"),
    )


def flatten(order_pages: DataFrame) -> DataFrame:
    """Elements as JSON text: seller_id, run_id, slice, page_offset, pos, element."""
    return elements(order_pages).select(
        "seller_id", *PAGE_KEY, "pos", J.compact("e").alias("element")
    )


def run_starts(order_pages: DataFrame) -> DataFrame:
    """Per run: the smallest fetched_at among its landed page rows (any status)."""
    return order_pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_started_at"))


def labelled_once(responses: DataFrame) -> DataFrame:
    """Distinct landed rows with their triage ``label``, without the body.

    The label is taken before the de-duplication and the body is compared by its
    digest, so the shuffle never carries whole bodies."""
    return (
        responses.select(*R.identity(responses), triage_label(F.col("http_status"), F.col("body")).alias("label"))
        .distinct()
        .drop("_body_digest")
    )


def triage(order_pages: DataFrame, order_details: DataFrame) -> DataFrame:
    """One row per distinct landed search or detail response with its label."""
    pages = labelled_once(order_pages)
    pages = pages.select(
        F.lit("order_pages").alias("source"),
        page_ref(pages).alias("ref"),
        "fetched_at",
        "http_status",
        "label",
    )
    details = labelled_once(order_details).select(
        F.lit("order_details").alias("source"),
        F.col("order_id").cast("string").alias("ref"),
        "fetched_at",
        "http_status",
        "label",
    )
    return pages.unionByName(details)
