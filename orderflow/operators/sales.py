"""Sales figures from the stored orders and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import checkpointed

PAID = "paid"


def daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """What each seller sold per day, status and currency.

    Units are added up per order before the join, so an order counts once, however many
    lines it has.  Lines of unknown orders are left out."""
    units = lines.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    return orders.join(units, "order_id", "left").groupBy(
        "seller_id", F.to_date("date_created").alias("day"), "status", "currency_id",
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        F.sum("paid_amount").cast("decimal(38,2)").alias("paid_amount"),
    )


LISTING = ["seller_id", "item_id", "currency_id"]


def listing_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, orders, amount and current title of every listing, from the lines of paid orders.

    Lines are first added up within their order, where the join has left them."""
    paid = orders.filter(F.col("status") == PAID).select("order_id", "seller_id", "date_created")
    per_order = lines.join(paid, "order_id").groupBy("order_id", *LISTING, "date_created").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"),
        # Boxed, so that the latest title counts even if it is null.
        F.max_by(F.struct("title"), F.struct("variation_id")).alias("title"),
        F.max(F.struct("variation_id")).alias("variation"),
    )
    return per_order.groupBy(*LISTING).agg(
        F.max_by("title", F.struct("date_created", "order_id", "variation")).getField("title").alias("title"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
    )


def best_sellers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every listing with its ``rank`` by units among its seller's listings in the same currency.

    A rank is 1 plus the number of listings with more units.  It is read off the number
    of listings for each number of units, of which there are few, so a seller with very
    many listings never fills one window."""
    totals = checkpointed(listing_totals(orders, lines))
    level = ["seller_id", "currency_id", "units"]
    above = Window.partitionBy("seller_id", "currency_id").orderBy(F.desc("units")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = checkpointed(totals.groupBy(*level).agg(F.count(F.lit(1)).alias("n")).select(
        *[F.col(c).alias(f"_{c}") for c in level], (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank")))
    same = F.lit(True)
    for c in level:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return totals.join(ranks, same).select(*LISTING, "title", "units", "orders", "amount", "rank")
