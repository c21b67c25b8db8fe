"""The login-key ledger job: append issued keys, apply redemption attempts, write the
next ledger and every attempt's outcome as new snapshots."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import ledger as L
from orderflow.session import fresh_dir


@dataclass
class LedgerOutput:
    root: str
    ledger: str
    outcomes: str
    rejected_hashes: str


def run(spark: SparkSession, state_ledger: DataFrame, issued_keys: DataFrame, attempts: DataFrame,
        out_dir: str | None = None) -> LedgerOutput:
    root = out_dir or fresh_dir(spark, "state-ledger-sync")
    out = LedgerOutput(root, f"{root}/ledger", f"{root}/outcomes", f"{root}/rejected_hashes")
    appended, bad = L.append_keys(state_ledger, issued_keys)
    bad.write.mode("errorifexists").parquet(out.rejected_hashes)
    appended_path = f"{root}/_appended"
    appended.write.mode("errorifexists").parquet(appended_path)
    ledger = spark.read.schema(state_ledger.schema).parquet(appended_path)
    outcomes = L.redeem(attempts, ledger)
    outcomes.write.mode("errorifexists").parquet(out.outcomes)
    decided = spark.read.parquet(out.outcomes)
    L.apply_redemptions(ledger, decided).write.mode("errorifexists").parquet(out.ledger)
    return out
