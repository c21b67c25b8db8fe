"""Streaming forms of the triage counts, key redemption and token ledger jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.functions import rows as R
from orderflow.operators import ledger as L
from orderflow.operators import pages as P
from orderflow.operators import tokens as TK
from orderflow.session import prepare
from orderflow.streaming import snapshots as SN

TRIAGE_COUNTS = "seller_id bigint, day date, label string, responses bigint"
OUTCOMES = "attempt_id bigint, state_hash string, ts timestamp_ntz, outcome string"


def triage_counts(spark: SparkSession, pages_stream: DataFrame, root: str, checkpoint: str) -> None:
    """Running responses per (seller, day of fetched_at, triage label).

    Identical landed rows count once across micro-batches: rows are de-duplicated
    on their columns with the body reduced to its SHA-256, so the dedup state
    holds keys and hashes, never bodies.  No watermark: a late row still counts
    toward its own day."""
    prepare(spark)
    keyed = pages_stream.withColumn("_body_digest", R.digest(F.col("body")))
    unique = keyed.dropDuplicates(
        ["seller_id", "run_id", "slice", "page_offset", "fetched_at", "http_status", "_body_digest"]
    )
    counts = unique.select(
        "seller_id", F.to_date("fetched_at").alias("day"), P.triage_label(F.col("http_status"), F.col("body")).alias("label")
    ).groupBy("seller_id", "day", "label").agg(F.count(F.lit(1)).alias("responses"))
    SN.run_available(counts, lambda df, epoch: SN.write_epoch(df, root, epoch), checkpoint, output_mode="complete")


def redemptions(spark: SparkSession, attempts_stream: DataFrame, ledger: DataFrame, root: str, checkpoint: str) -> None:
    """Decide attempts as they arrive, keeping the outcome table current.

    The outcome of an attempt depends on its key's earliest attempt, which may
    arrive in a later micro-batch.  Each micro-batch therefore re-decides only
    the keys it touches, from every attempt seen for them, and carries the other
    keys' outcomes over unchanged; the result after any split of the stream
    equals the batch job.  Every epoch writes its own attempts and outcomes
    snapshots, so a replayed epoch overwrites itself and nothing is decided
    twice."""
    prepare(spark)
    attempts_ddl = schemas.LANDED["attempts"]

    def handle(batch: DataFrame, epoch: int) -> None:
        prev_attempts = SN.previous(spark, f"{root}/attempts", epoch, attempts_ddl)
        prev_outcomes = SN.previous(spark, f"{root}/outcomes", epoch, OUTCOMES)
        new = batch.select("attempt_id", "state_hash", "ts")
        if prev_attempts is not None:
            new = new.join(prev_attempts.select("attempt_id"), "attempt_id", "left_anti")
        seen = new if prev_attempts is None else prev_attempts.unionByName(new)
        SN.write_epoch(seen.dropDuplicates(["attempt_id"]), f"{root}/attempts", epoch)
        seen = spark.read.schema(attempts_ddl).parquet(SN.epoch_path(f"{root}/attempts", epoch))
        touched = batch.select("state_hash").distinct()
        redecided = L.redeem(seen.join(touched, "state_hash", "left_semi"), ledger)
        outcomes = redecided if prev_outcomes is None else prev_outcomes.join(
            touched, "state_hash", "left_anti").unionByName(redecided)
        SN.write_epoch(outcomes, f"{root}/outcomes", epoch)
        decided = spark.read.schema(OUTCOMES).parquet(SN.epoch_path(f"{root}/outcomes", epoch))
        SN.write_epoch(L.apply_redemptions(ledger, decided), f"{root}/ledger", epoch)

    SN.run_available(attempts_stream, handle, checkpoint)


def token_ledger(spark: SparkSession, grants_stream: DataFrame, token_ledger_df: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the token ledger current; grants apply in seq order across micro-batches.

    State per seller is the grant with the highest seq and the first grant time,
    combined by seq, so a lower seq arriving later and a grant delivered twice
    both leave the same state as the batch job."""
    prepare(spark)
    state_ddl = (
        "seller_id bigint, last struct<seq:bigint, token_type:string, scope:string, expires_at:timestamp_ntz, "
        "granted_at:timestamp_ntz>, first struct<seq:bigint, granted_at:timestamp_ntz>"
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        SN.write_epoch(TK.rejects(batch), f"{root}/rejects", epoch)
        grants = TK.service_expiry(batch)
        new = grants.groupBy("seller_id").agg(
            F.max(F.struct("seq", "token_type", "scope", "expires_at", "granted_at")).alias("last"),
            F.min(F.struct("seq", "granted_at")).alias("first"),
        )
        prev = SN.previous(spark, f"{root}/state", epoch, state_ddl)
        state = new if prev is None else prev.unionByName(new).groupBy("seller_id").agg(
            F.max("last").alias("last"), F.min("first").alias("first")
        )
        SN.write_epoch(state, f"{root}/state", epoch)
        state = spark.read.schema(state_ddl).parquet(SN.epoch_path(f"{root}/state", epoch))
        per_seller = state.select(
            "seller_id", F.struct("last.token_type", "last.scope", "last.expires_at", "last.granted_at").alias("last"),
            F.col("first.granted_at").alias("first_granted_at"),
        )
        SN.write_epoch(TK.apply(token_ledger_df, per_seller, clear_revocation=False), f"{root}/ledger", epoch)

    SN.run_available(grants_stream, handle, checkpoint)


def latest_or(spark: SparkSession, root: str, ddl: str, fallback: DataFrame) -> DataFrame:
    df = SN.latest(spark, root, ddl)
    return fallback if df is None else df


LEDGER_DDL = schemas.STATE_LEDGER
TOKEN_DDL = schemas.TOKEN_LEDGER
