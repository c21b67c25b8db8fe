"""Listings that are bought together, from the stored orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.sales import PAID
from orderflow.session import checkpointed

# A purchase is known by its pack, or by its order where there is no pack.
PURCHASE = ["seller_id", "pack", "single"]


def purchased_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every item of every purchase once.  Paid orders of one seller in the same pack are one purchase."""
    pack = F.nullif("pack_id", F.lit(0))
    # Stored first, so that the join can split an order with very many lines.
    paid = checkpointed(orders.filter(F.col("status") == PAID).select(
        "order_id", "seller_id", F.coalesce(pack, "order_id").alias("pack"), pack.isNull().alias("single")))
    return lines.select("order_id", "item_id").join(paid, "order_id").select(*PURCHASE, "item_id").distinct()


def bought_together(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every pair of a seller's items that share a purchase, with ``lift``: how many times more
    often they do than they would if items were bought independently.

    The join on the purchase makes only pairs that are part of the result.  They are counted
    before the shuffle, and both inputs are stored, so that a large purchase spreads over tasks."""
    held = checkpointed(purchased_items(orders, lines))
    a = held.withColumnRenamed("item_id", "item_a")
    b = held.withColumnRenamed("item_id", "item_b")
    pairs = a.join(b, PURCHASE).filter("item_a < item_b").groupBy("seller_id", "item_a", "item_b").agg(
        F.count(F.lit(1)).alias("purchases"))
    everything = held.select(*PURCHASE).distinct().groupBy("seller_id").agg(F.count(F.lit(1)).alias("_all"))
    per_item = checkpointed(held.groupBy("seller_id", "item_id").agg(F.count(F.lit(1)).alias("n")))
    of_a = per_item.withColumnsRenamed({"item_id": "item_a", "n": "purchases_a"}).join(everything, "seller_id")
    of_b = per_item.withColumnsRenamed({"item_id": "item_b", "n": "purchases_b"})
    chance = F.col("purchases_a").cast("double") * F.col("purchases_b")
    return pairs.join(of_a, ["seller_id", "item_a"]).join(of_b, ["seller_id", "item_b"]).select(
        "seller_id", "item_a", "item_b", "purchases", "purchases_a", "purchases_b",
        (F.col("purchases").cast("double") * F.col("_all") / chance).alias("lift"))
