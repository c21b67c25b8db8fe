"""Which buyers come back, from the stored orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.sales import PAID


def monday(time: Column) -> Column:
    """The Monday on or before a time."""
    day = F.to_date(time)
    return F.date_sub(day, F.weekday(day))


def retention(orders: DataFrame) -> DataFrame:
    """How many buyers of each weekly cohort bought again, by weeks since their first purchase.

    Only paid orders of known buyers count; a cohort is the buyers whose first one at a seller
    fell in the same week.  Orders are first counted per buyer and week, so both windows see
    at most one row for each week, however much a buyer or a seller's buyers order."""
    weekly = orders.filter((F.col("status") == PAID) & F.col("buyer_id").isNotNull()).groupBy(
        "seller_id", "buyer_id", monday(F.col("date_created")).alias("week"),
    ).agg(F.count(F.lit(1)).alias("orders"))
    cohort_week = F.min("week").over(Window.partitionBy("seller_id", "buyer_id"))
    counts = weekly.withColumn("cohort_week", cohort_week).groupBy(
        "seller_id", "cohort_week", F.expr("CAST(date_diff(week, cohort_week) / 7 AS INT)").alias("week_no"),
    ).agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"))
    # Everyone in a cohort bought in its first week.
    size = F.max(F.when(F.col("week_no") == 0, F.col("buyers"))).over(Window.partitionBy("seller_id", "cohort_week"))
    return counts.withColumn("cohort_buyers", size)
