"""Single-use login keys: append issued keys as hashes, decide redemptions, purge old rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.schemas import STATE_COLUMNS
from orderflow.session import checkpointed

KEY_LIFETIME_MINUTES = 10
REQUESTER_MAX_CHARS = 255
HASH_LENGTH = 64
DEFAULT_MAX_AGE_DAYS = 30

OUTCOMES = ("invalid_state", "state_already_used", "state_expired", "accepted")


def hash_keys(issued_keys: DataFrame) -> DataFrame:
    """Issued keys as ledger rows: SHA-256 hex of the key's UTF-8 bytes, expiry ten
    minutes after issue, requester cut to 255 characters ('' for NULL).  The key
    text itself is dropped.  One row per hash, from its earliest issue."""
    rows = issued_keys.distinct().select(
        F.sha2(F.col("state"), 256).alias("state_hash"),
        F.col("issued_at"),
        F.substring(F.coalesce(F.col("requester"), F.lit("")), 1, REQUESTER_MAX_CHARS).alias("requester"),
    )
    first = rows.groupBy("state_hash").agg(F.min_by(F.struct("issued_at", "requester"), "issued_at").alias("f"))
    return first.select(
        "state_hash",
        F.timestamp_add("MINUTE", F.lit(KEY_LIFETIME_MINUTES), F.col("f.issued_at")).alias("expires_at"),
        F.col("f.requester").alias("requester"),
        F.lit(None).cast("timestamp_ntz").alias("used_at"),
    )


def append_keys(state_ledger: DataFrame, issued_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next ledger, rejected hashes).  Stored rows are unchanged; a hash already
    stored keeps its stored row; hashes that are not 64 characters are rejected."""
    hashed = hash_keys(issued_keys)
    good = hashed.filter(F.length("state_hash") == HASH_LENGTH)
    bad = hashed.filter(F.length("state_hash") != HASH_LENGTH)
    new = good.join(state_ledger.select("state_hash"), "state_hash", "left_anti")
    return state_ledger.select(*STATE_COLUMNS).unionByName(new.select(*STATE_COLUMNS)), bad


def redeem(attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcome of every attempt against the ledger.

    Attempts of one hash are taken in (ts, attempt_id) order.  Only a hash's first
    attempt can be accepted -- later attempts are already used (if the first was
    accepted) or expired -- so one aggregate per hash plus a join decides every
    attempt.  The decisions are stored first: what remains is one plain join, in which
    adaptive execution splits the attempts of a hot hash over several tasks."""
    first = attempts.groupBy("state_hash").agg(F.min(F.struct("ts", "attempt_id")).alias("first"))
    keyed = ledger.select("state_hash", "expires_at", F.col("used_at").alias("stored_used_at"), F.lit(True).alias("known"))
    decisions = checkpointed(first.join(keyed, "state_hash", "left"))
    joined = attempts.join(decisions, "state_hash")
    known = F.coalesce(F.col("known"), F.lit(False)) & (F.length("state_hash") == HASH_LENGTH)
    is_first = (F.col("ts") == F.col("first.ts")) & (F.col("attempt_id") == F.col("first.attempt_id"))
    first_accepted = F.col("expires_at").isNotNull() & (F.col("expires_at") > F.col("first.ts"))
    outcome = (
        F.when(~known, F.lit("invalid_state"))
        .when(F.col("stored_used_at").isNotNull(), F.lit("state_already_used"))
        .when(is_first & first_accepted, F.lit("accepted"))
        .when(~is_first & first_accepted, F.lit("state_already_used"))
        .otherwise(F.lit("state_expired"))
    )
    return joined.select("attempt_id", "state_hash", "ts", outcome.alias("outcome"))


def apply_redemptions(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger with ``used_at`` set to the accepted attempt's time; all else kept."""
    used = outcomes.filter(F.col("outcome") == "accepted").select("state_hash", F.col("ts").alias("_used"))
    return ledger.join(used, "state_hash", "left").select(
        "state_hash", "expires_at", "requester",
        F.when(F.col("_used").isNotNull(), F.col("_used")).otherwise(F.col("used_at")).alias("used_at"),
    )


def effective_max_age(max_age_days: int) -> int:
    return max(1, int(max_age_days))


def purge_mark(ledger: DataFrame, as_of: _dt.datetime, max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """The ledger with ``purge``: used before the cutoff, or unused and expired
    before it (cutoff = as_of - N days, N at least 1; both NULL is kept)."""
    cutoff = as_of - _dt.timedelta(days=effective_max_age(max_age_days))
    c = F.lit(cutoff).cast("timestamp_ntz")
    old = F.when(F.col("used_at").isNotNull(), F.col("used_at") < c).otherwise(F.col("expires_at") < c)
    return ledger.withColumn("purge", F.coalesce(old, F.lit(False)))


def purge(ledger: DataFrame, as_of: _dt.datetime, max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    return purge_mark(ledger, as_of, max_age_days).filter(~F.col("purge")).drop("purge")


def purge_count(ledger: DataFrame, as_of: _dt.datetime, max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    n = effective_max_age(max_age_days)
    cutoff = as_of - _dt.timedelta(days=n)
    return purge_mark(ledger, as_of, max_age_days).agg(
        F.count_if(F.col("purge")).alias("purged"), F.count_if(~F.col("purge")).alias("kept")
    ).select(
        F.lit(n).cast("int").alias("max_age_days"),
        F.lit(cutoff).cast("timestamp_ntz").alias("cutoff"),
        "purged",
        "kept",
    )
