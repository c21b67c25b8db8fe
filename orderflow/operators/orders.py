"""Order elements to typed order rows, or to rejects with a reason."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import clean as C
from orderflow.functions import json as J
from orderflow.schemas import ARRIVAL

ORDER_ROW = [
    "order_id", "seller_id", "pack_id", "buyer_id", "shipping_id", "status", "status_detail",
    "order_type", "currency_id", "total_amount", "paid_amount", "date_created", "date_closed",
    "last_updated", "raw_json",
]
INSERT_ONLY = ["seller_id", "pack_id", "buyer_id", "shipping_id"]
OVERWRITTEN = [c for c in ORDER_ROW if c not in ("order_id", *INSERT_ONLY)]

REJECT_REASONS = (
    "not_object", "missing_id", "bad_id", "bad_pack_id", "bad_buyer_id", "bad_shipping_id",
)


def pack_choice(e):
    """``pack_id`` if truthy, else ``packId`` exactly as given."""
    return J.first_truthy(J.member(e, "$.pack_id"), J.member(e, "$.packId"))


_TEXT_FIELDS = ["status", "status_detail", "order_type", "currency_id"]
_MONEY_FIELDS = ["total_amount", "paid_amount"]
_DATE_FIELDS = ["date_created", "date_closed", "last_updated"]


def typed(elements: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Every element with its typed order columns and ``reject_reason`` (NULL when kept).

    Keeps ``e`` (the element) and ``order_items`` (its lines, a variant) for the
    line jobs.  Built in stages -- member values, their JSON kinds, then typed
    columns -- so every generated expression stays small."""
    e = F.col("e")
    members = elements.select(
        *ARRIVAL, "seller_id", "fetched_at", "e",
        J.member(e, "$.id").alias("v_id"),
        J.member(e, "$.pack_id").alias("v_pack_id"),
        J.member(e, "$.packId").alias("v_packId"),
        J.member(e, "$.buyer.id").alias("v_buyer"),
        J.member(e, "$.shipping.id").alias("v_shipping"),
        *[J.member(e, f"$.{c}").alias(f"v_{c}") for c in _TEXT_FIELDS + _MONEY_FIELDS + _DATE_FIELDS],
        J.member(e, "$.order_items").alias("order_items"),
    )
    kinds = J.with_kinds(members, "e", *[f"v_{c}" for c in _MONEY_FIELDS])
    chosen = kinds.select("*", J.first_truthy("v_pack_id", "v_packId").alias("v_pack"))
    ids = chosen.select(
        "*",
        J.integer("v_id").alias("order_id"),
        J.integer("v_pack").alias("pack_id"),
        J.integer("v_buyer").alias("buyer_id"),
        J.integer("v_shipping").alias("shipping_id"),
    )
    reason = (
        F.when(F.col("e_k") != "object", F.lit("not_object"))
        .when(~J.present("v_id"), F.lit("missing_id"))
        .when(F.col("order_id").isNull(), F.lit("bad_id"))
        .when(J.present("v_pack") & F.col("pack_id").isNull(), F.lit("bad_pack_id"))
        .when(J.present("v_buyer") & F.col("buyer_id").isNull(), F.lit("bad_buyer_id"))
        .when(J.present("v_shipping") & F.col("shipping_id").isNull(), F.lit("bad_shipping_id"))
    )
    return ids.select(
        *ARRIVAL,
        "fetched_at",
        "order_id",
        "seller_id",
        "pack_id",
        "buyer_id",
        "shipping_id",
        *[J.text(f"v_{c}").alias(c) for c in _TEXT_FIELDS],
        *[C.money(f"v_{c}", f"v_{c}_k").alias(c) for c in _MONEY_FIELDS],
        F.coalesce(C.timestamp("v_date_created"), F.lit(as_of).cast("timestamp_ntz")).alias("date_created"),
        C.timestamp("v_date_closed").alias("date_closed"),
        C.timestamp("v_last_updated").alias("last_updated"),
        J.compact(e).alias("raw_json"),
        reason.alias("reject_reason"),
        "order_items",
        "e",
    )


def document_fields(doc: str, columns: list[str]) -> list[Column]:
    """The given text, money and date columns and ``raw_json``, read from an order document."""
    def read(name: str) -> Column:
        value = J.member(doc, f"$.{name}")
        if name == "raw_json":
            return J.compact(doc)
        return C.money(value) if name in _MONEY_FIELDS else C.timestamp(value) if name in _DATE_FIELDS else J.text(value)

    return [read(c).alias(c) for c in columns]


def accepted(typed_orders: DataFrame) -> DataFrame:
    return typed_orders.filter(F.col("reject_reason").isNull())


def normalize(elements: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Accepted elements as the fifteen order columns plus their arrival key."""
    return accepted(typed(elements, as_of)).select(*ARRIVAL, *ORDER_ROW)


def rejects(elements: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Rejected elements with the first failing rule as ``reject_reason``."""
    return (
        typed(elements, as_of)
        .filter(F.col("reject_reason").isNotNull())
        .select(*ARRIVAL, "seller_id", "reject_reason", "raw_json")
    )


def pack_aliases(elements: DataFrame) -> DataFrame:
    """The pack id alias pair resolved with the first-truthy rule, for object elements."""
    e = F.col("e")
    first = J.member(e, "$.pack_id")
    second = J.member(e, "$.packId")
    chosen = J.first_truthy(first, second)
    chosen_text = F.when(J.present(chosen), J.compact(chosen))
    source = (
        F.when(chosen_text.isNull(), F.lit(None).cast("string"))
        .when(J.truthy(first), F.lit("pack_id"))
        .otherwise(F.lit("packId"))
    )
    return elements.filter(J.is_object(e)).select(
        *ARRIVAL, chosen_text.alias("chosen"), source.alias("source")
    )


def date_fields(elements: DataFrame) -> DataFrame:
    """The three date fields of object elements as UTC timestamps, no clock fallback."""
    e = F.col("e")
    return elements.filter(J.is_object(e)).select(
        *ARRIVAL,
        *[C.timestamp(J.member(e, f"$.{c}")).alias(c) for c in ("date_created", "date_closed", "last_updated")],
    )


def archive(elements: DataFrame) -> DataFrame:
    """Compact JSON audit copy of every element."""
    return elements.select(*ARRIVAL, J.compact("e").alias("archive"))
