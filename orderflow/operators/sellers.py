"""Seller profiles: typed seller rows and the seller upserts of the sync and the login service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import clean as C
from orderflow.functions import json as J

PROFILE_FIELDS = ["nickname", "site_id", "email", "first_name", "last_name", "country_id"]
NARROW_FIELDS = ["nickname", "site_id", "email"]
WIDE_ONLY = ["first_name", "last_name", "country_id"]
PROFILE_ORDER = ["run_id", "fetched_at"]


def clean_refs(refs: DataFrame) -> DataFrame:
    """seller_ref -> digits, seller_id and valid, for a frame with a seller_ref column."""
    return refs.select(
        "seller_ref",
        C.seller_digits("seller_ref").alias("digits"),
        C.seller_id("seller_ref").alias("seller_id"),
        C.seller_id("seller_ref").isNotNull().alias("valid"),
    )


def normalize(seller_profiles: DataFrame) -> DataFrame:
    """Distinct profile rows with a valid seller reference, in the wide form.

    A non-object body, or an error object (numeric ``status`` >= 400 and no ``id``),
    counts as the empty profile {}."""
    doc = J.parse("body")
    status = J.member(doc, "$.status")
    is_error = (
        (J.kind(status) == "number")
        & (F.try_variant_get(status, "$", "double") >= 400)
        & ~J.member(doc, "$.id").isNotNull()
    )
    usable = J.is_object(doc) & ~F.coalesce(is_error, F.lit(False))
    rows = seller_profiles.distinct().select(
        C.seller_id("seller_ref").alias("seller_id"),
        "run_id",
        "fetched_at",
        F.when(usable, doc).alias("profile"),
    ).filter(F.col("seller_id").isNotNull())
    p = F.col("profile")
    empty = p.isNull() | (F.size(J.as_object(p)) == 0)
    return rows.select(
        "seller_id",
        "run_id",
        "fetched_at",
        *[J.text(J.member(p, f"$.{c}")).alias(c) for c in PROFILE_FIELDS],
        F.coalesce(
            J.member(p, "$.first_name").isNotNull() | J.member(p, "$.last_name").isNotNull(),
            F.lit(False),
        ).alias("wide"),
        F.when(~empty, J.compact(p)).alias("raw_json"),
    )


def upsert_narrow(normalized: DataFrame) -> DataFrame:
    """Profiles applied in (run_id, fetched_at) order: every row sets nickname,
    site_id, email and raw_json; names and country come from the last wide row."""
    order = F.struct(*PROFILE_ORDER)
    wide_order = F.when(F.col("wide"), order)
    return normalized.groupBy("seller_id").agg(
        F.max_by(F.struct(*NARROW_FIELDS, "raw_json", "fetched_at"), order).alias("last"),
        F.max_by(F.struct(*WIDE_ONLY), wide_order).alias("last_wide"),
    ).select(
        "seller_id",
        *[F.col(f"last.{c}").alias(c) for c in NARROW_FIELDS],
        *[F.col(f"last_wide.{c}").alias(c) for c in WIDE_ONLY],
        F.col("last.raw_json").alias("raw_json"),
        F.col("last.fetched_at").alias("updated_at"),
    )


def upsert_wide(normalized: DataFrame) -> DataFrame:
    """Every profile overwrites all seven seller columns: the last row per seller wins."""
    order = F.struct(*PROFILE_ORDER)
    return normalized.groupBy("seller_id").agg(
        F.max_by(F.struct(*PROFILE_FIELDS, "raw_json", "fetched_at"), order).alias("last")
    ).select(
        "seller_id",
        *[F.col(f"last.{c}").alias(c) for c in PROFILE_FIELDS],
        F.col("last.raw_json").alias("raw_json"),
        F.col("last.fetched_at").alias("updated_at"),
    )


def sync_sellers(seller_profiles: DataFrame) -> DataFrame:
    """The sellers table the order sync keeps: narrow columns of each seller's last profile."""
    order = F.struct(*PROFILE_ORDER)
    return normalize(seller_profiles).groupBy("seller_id").agg(
        F.max_by(F.struct(*NARROW_FIELDS, "raw_json"), order).alias("last")
    ).select(
        "seller_id", *[F.col(f"last.{c}").alias(c) for c in NARROW_FIELDS], F.col("last.raw_json").alias("raw_json")
    )
