"""Status history: the spans in which an order held a status, from every state it was seen in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.schemas import ARRIVAL
from orderflow.session import checkpointed


def observed_states(synced_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``order_id``, ``at`` (last_updated) and ``state`` of every state an order was seen in.

    Of an order's rows with equal times the last arrival counts; the stored row came
    before all deliveries.  Rows without a time say nothing about the history."""
    state = F.struct("status", "status_detail").alias("state")
    stored = synced_orders.select("order_id", F.col("last_updated").alias("at"), state,
                                  F.struct(*[F.lit(None).cast(t).alias(c) for c, t in zip(ARRIVAL, ("long", "int", "int", "int"))]).alias("arrival"))
    landed = deliveries.select("order_id", F.col("last_updated").alias("at"), state, F.struct(*[
        F.col(c).cast(t).alias(c) for c, t in zip(ARRIVAL, ("long", "int", "int", "int"))]).alias("arrival"))
    return (stored.unionByName(landed).filter(F.col("at").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("order_id", "at").agg(F.max_by("state", "arrival").alias("state")))


def _with_neighbour(rows: DataFrame, name: str, value: Column, after: bool) -> DataFrame:
    """``rows`` with ``name``: ``value`` of the order's row before (or after) by time, null at the end.

    Rows are compared within an order's month, and across months only the outermost row
    of each counts, so an order with very many states is never one window."""
    step, outermost = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    boxed = F.struct(value.alias("value"))  # a null value differs from no neighbour
    months = rows.groupBy("order_id", "month").agg(outermost(boxed, F.col("at")).alias("edge"))
    beyond = months.select("order_id", "month", step("edge").over(Window.partitionBy("order_id").orderBy("month")).alias("beyond"))
    within = rows.withColumn(name, step(boxed).over(Window.partitionBy("order_id", "month").orderBy("at")))
    return within.join(beyond, ["order_id", "month"]).withColumn(name, F.coalesce(name, "beyond")).drop("beyond")


def status_spans(states: DataFrame) -> DataFrame:
    """One row per span of equal neighbouring states: ``valid_from``, ``valid_to`` (null for the last) and the state."""
    rows = checkpointed(states.withColumn("month", F.date_trunc("month", "at")))
    before = _with_neighbour(rows, "before", F.col("state"), after=False)
    # Only the rows at which the state changes are looked at again.
    starts = checkpointed(before.filter(~F.col("before.value").eqNullSafe(F.col("state")) | F.col("before").isNull()).drop("before"))
    return _with_neighbour(starts, "next", F.col("at"), after=True).select(
        "order_id", F.col("at").alias("valid_from"), F.col("next.value").alias("valid_to"), "state.status", "state.status_detail")
