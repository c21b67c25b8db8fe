"""Order lines: from the search element itself, or backfilled from the order's detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions import clean as C
from orderflow.functions import json as J
from orderflow.operators.pages import latest_per_key
from orderflow.schemas import ARRIVAL

LINE_KEY = [*ARRIVAL, "item_pos"]
LINE_ROW = [
    "order_id", "item_id", "variation_id", "title", "sku", "quantity", "currency_id",
    "unit_price", "full_unit_price", "sale_fee", "raw_json",
]
LINE_COLUMNS = [*LINE_KEY, *LINE_ROW]


_LINE_MEMBERS = {
    "v_item_id": "$.item.id", "v_oi_item_id": "$.item_id",
    "v_item_variation": "$.item.variation_id", "v_oi_variation": "$.variation_id",
    "v_item_title": "$.item.title", "v_oi_title": "$.title",
    "v_item_seller_sku": "$.item.seller_sku", "v_item_sku": "$.item.sku",
    "v_oi_seller_sku": "$.seller_sku", "v_oi_sku": "$.sku",
    "v_quantity": "$.quantity", "v_currency": "$.currency_id",
    "v_unit_price": "$.unit_price", "v_full_unit_price": "$.full_unit_price", "v_sale_fee": "$.sale_fee",
}
_PRICES = ["unit_price", "full_unit_price", "sale_fee"]


def typed_lines(orders: DataFrame, lines: Column, fallback_currency: Column, source: str | Column) -> DataFrame:
    """Every object element of the ``lines`` array with a truthy item id, typed.

    ``orders`` carries the arrival key and ``order_id``.  A non-array gives no rows,
    non-object elements are skipped, and a non-object ``item`` reads as {} (a path
    into it finds nothing).  ``bad_variation`` marks lines whose variation id is
    present but not an integer; they are quarantined, not loaded."""
    exploded = orders.select(
        *ARRIVAL,
        "order_id",
        fallback_currency.alias("_fallback_currency"),
        (F.lit(source) if isinstance(source, str) else source).alias("_source"),
        F.posexplode(J.as_array(lines)).alias("item_pos", "oi"),
    )
    oi = F.col("oi")
    members = J.with_kinds(
        exploded.filter(J.is_object(oi)).select(
            "*", *[J.member(oi, p).alias(n) for n, p in _LINE_MEMBERS.items()]
        ),
        *[f"v_{c}" for c in _PRICES],
    )
    chosen = members.select(
        "*",
        J.first_truthy("v_item_id", "v_oi_item_id").alias("c_item_id"),
        J.first_truthy("v_item_variation", "v_oi_variation").alias("c_variation"),
        J.first_truthy("v_item_title", "v_oi_title").alias("c_title"),
        J.first_truthy("v_item_seller_sku", "v_item_sku", "v_oi_seller_sku", "v_oi_sku").alias("c_sku"),
    ).filter(J.truthy("c_item_id"))
    typed_ = chosen.select("*", J.integer("c_variation").alias("variation_id"))
    return typed_.select(
        *LINE_KEY,
        "order_id",
        J.text("c_item_id").alias("item_id"),
        "variation_id",
        J.text("c_title").alias("title"),
        J.text("c_sku").alias("sku"),
        F.coalesce(J.integer("v_quantity").try_cast("int"), F.lit(0)).alias("quantity"),
        F.when(J.truthy("v_currency"), J.text("v_currency"))
        .otherwise(F.col("_fallback_currency"))
        .alias("currency_id"),
        *[C.money(f"v_{c}", f"v_{c}_k").alias(c) for c in _PRICES],
        J.compact(oi).alias("raw_json"),
        (J.present("c_variation") & F.col("variation_id").isNull()).alias("bad_variation"),
        F.col("_source").alias("source"),
    )


def search_lines(accepted_orders: DataFrame) -> DataFrame:
    """Typed lines of each accepted element's own ``order_items``; currency falls back
    to the order's."""
    return typed_lines(accepted_orders, F.col("order_items"), F.col("currency_id"), "search")


def needs_backfill(accepted_orders: DataFrame) -> DataFrame:
    """Accepted elements whose ``order_items`` is falsy (missing, null, false, 0, '', [], {})."""
    return accepted_orders.filter(~J.truthy_container("order_items"))


def _usable(status: Column, doc: Column) -> Column:
    """A detail a backfill may use: status 200 and a JSON object with at least one member."""
    return (status == 200) & F.coalesce(F.size(J.as_object(doc)) > 0, F.lit(False))


def detail_latest(order_details: DataFrame) -> DataFrame:
    """The latest landed detail response per order, with ``usable``: status 200 and a
    JSON object body with at least one member."""
    latest = latest_per_key(order_details, ["order_id"])
    return latest.select(
        "order_id",
        "fetched_at",
        "http_status",
        _usable(F.col("http_status"), J.parse("body")).alias("usable"),
        "body",
    )


def latest_documents(order_details: DataFrame) -> DataFrame:
    """order_id and ``detail``, the parsed body of its latest response; null if that is not usable."""
    parsed = latest_per_key(order_details, ["order_id"]).select("order_id", "http_status", J.parse("body").alias("doc"))
    return parsed.select("order_id", F.when(_usable(F.col("http_status"), F.col("doc")), F.col("doc")).alias("detail"))


def backfill_lines(accepted_orders: DataFrame, details: DataFrame) -> DataFrame:
    """Lines of elements delivered without items, taken from the order's latest usable
    detail document; each delivery separately, inheriting the detail's currency."""
    # Each detail body is parsed once; an unusable detail gives no lines.
    docs = details.select("order_id", F.col("http_status").alias("_detail_status"), J.parse("body").alias("detail"))
    missing = needs_backfill(accepted_orders).select(*ARRIVAL, "order_id")
    joined = missing.join(docs, "order_id", "inner")
    return typed_lines(
        joined,
        F.when(_usable(F.col("_detail_status"), F.col("detail")), J.member("detail", "$.order_items")),
        J.text(J.member("detail", "$.currency_id")),
        "detail",
    )


def order_lines(accepted_orders: DataFrame, details: DataFrame) -> DataFrame:
    """Search and backfilled lines together, in one pass over the accepted elements.

    An element delivered without items is joined to its order's latest detail (the
    join matches no other element), and one explode reads either the element's own
    ``order_items`` or the detail's.  The rows equal ``search_lines`` plus
    ``backfill_lines``, but the elements are derived once, and the join leaves the
    lines partitioned by ``order_id``, which their collapse per (order, item,
    variation) can keep."""
    docs = details.select(
        F.col("order_id").alias("_detail_order"),
        F.col("http_status").alias("_detail_status"),
        J.parse("body").alias("detail"),
    )
    flagged = accepted_orders.withColumn("_needs", ~J.truthy_container("order_items"))
    joined = flagged.join(docs, (F.col("order_id") == F.col("_detail_order")) & F.col("_needs"), "left")
    needs = F.col("_needs")
    backfill = needs & _usable(F.col("_detail_status"), F.col("detail"))
    return typed_lines(
        joined,
        F.when(backfill, J.member("detail", "$.order_items")).when(~needs, F.col("order_items")),
        F.when(needs, J.text(J.member("detail", "$.currency_id"))).otherwise(F.col("currency_id")),
        F.when(needs, F.lit("detail")).otherwise(F.lit("search")),
    )


def loadable(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("bad_variation")).select(*LINE_COLUMNS)


def quarantined(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("bad_variation")).select(*LINE_KEY, "source", "order_id", "raw_json")
