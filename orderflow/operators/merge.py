"""Keyed merges: collapse repeated arrivals, then upsert into a stored table.

A merge returns the next snapshot of the target; nothing is updated in place.
Incoming nulls overwrite stored values: every choice branches on which side a
row came from, never on ``coalesce(new, old)``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first_cols: Sequence[str] = (),
    last_cols: Sequence[str] = (),
) -> DataFrame:
    """One row per key: ``first_cols`` from the earliest row in ``order``, ``last_cols``
    from the latest, nulls included, as repeated upserts in arrival order would give.

    A plain aggregate (``min_by``/``max_by`` over the arrival struct), so Spark
    combines partially before the shuffle and a hot key never becomes one group
    collected in memory."""
    arrival = F.struct(*[F.col(c) for c in order])
    aggs = []
    if first_cols:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in first_cols]), arrival).alias("_first"))
    if last_cols:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in last_cols]), arrival).alias("_last"))
    out = df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("_rows"),
                                F.min(F.col(order[0])).alias("_first_order"),
                                F.max(F.col(order[0])).alias("_last_order"))
    cols = [F.col(k) for k in keys]
    cols += [F.col(f"_first.{c}").alias(c) for c in first_cols]
    cols += [F.col(f"_last.{c}").alias(c) for c in last_cols]
    cols += [F.col("_rows"), F.col("_first_order"), F.col("_last_order")]
    return out.select(*cols)


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    keep: Sequence[str] = (),
    stamp: str | None = None,
    stamp_value: Column | _dt.datetime | None = None,
    null_safe: Sequence[str] = (),
    insert: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` (one row per key) into ``target``.

    ``columns`` is the output column order.  On a match, ``keep`` columns keep the
    target's value (even NULL) and every other column takes the batch's (even NULL);
    ``stamp`` gets ``stamp_value``.  New keys take the batch row (and the stamp)
    when ``insert`` is true; with ``insert`` false the target's key set is kept.
    Target rows absent from the batch are unchanged.  Keys in ``null_safe``
    match NULL to NULL.  ``carry`` names further columns of the batch to put last, NULL
    on rows absent from it."""
    if stamp is not None and stamp_value is None:
        raise ValueError("stamp needs a stamp_value")
    stamp_col = None
    if stamp is not None:
        stamp_col = stamp_value if isinstance(stamp_value, Column) else F.lit(stamp_value).cast("timestamp_ntz")
    batch_cols = [c for c in batch.columns if c in columns]
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in columns], F.lit(True).alias("t__present"))
    b = batch.select(*[F.col(c).alias(f"b__{c}") for c in [*batch_cols, *carry]], F.lit(True).alias("b__present"))
    cond = None
    for k in keys:
        c = (
            F.col(f"t__{k}").eqNullSafe(F.col(f"b__{k}"))
            if k in null_safe
            else F.col(f"t__{k}") == F.col(f"b__{k}")
        )
        cond = c if cond is None else cond & c
    how = "full" if insert else "left"
    joined = t.join(b, cond, how)
    in_t = F.coalesce(F.col("t__present"), F.lit(False))
    in_b = F.coalesce(F.col("b__present"), F.lit(False))
    out = []
    for c in columns:
        tc = F.col(f"t__{c}")
        bc = F.col(f"b__{c}") if c in batch_cols else None
        if c == stamp:
            value = F.when(in_b, stamp_col).otherwise(tc)
        elif c in keys:
            value = F.when(in_b, bc).otherwise(tc)
        elif bc is None:
            value = tc
        elif c in keep:
            value = F.when(in_t, tc).otherwise(bc)
        else:
            value = F.when(in_b, bc).otherwise(tc)
        out.append(value.alias(c))
    return joined.select(*out, *[F.col(f"b__{c}").alias(c) for c in carry])
