"""Checks of a finished load: do orders, lines and sellers fit together?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import checkpointed


def load_problems(orders: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order and problem.

    ``unknown_order``: lines name an order that is not stored.  ``unknown_seller``: the order's
    seller is not stored.  ``no_lines``: the order has none.  ``total_differs``: the lines add up
    to another amount than the order's total; not judged where a price or the total is missing."""
    amount = F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.when(F.count_if(F.col("unit_price").isNull()) == 0, amount).alias("lines_amount"))
    # Stored first, so that the join can split a seller with very many orders.
    known = checkpointed(sellers.select("seller_id").distinct()).withColumn("_seller", F.lit(True))
    stored = orders.select("order_id", "seller_id", "total_amount", F.lit(True).alias("_order"))
    both = stored.join(per_order, "order_id", "full").join(known, "seller_id", "left")
    order, none = F.col("_order").isNotNull(), F.col("lines").isNull()
    problems = F.array_compact(F.array(
        F.when(~order, "unknown_order"),
        F.when(order & F.col("_seller").isNull(), "unknown_seller"),
        F.when(none, "no_lines"),
        F.when(order & (F.col("total_amount") != F.col("lines_amount")), "total_differs")))
    return both.select("order_id", F.explode(problems).alias("problem"), "seller_id",
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "total_amount", "lines_amount")
