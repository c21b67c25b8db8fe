"""The token ledger job: validate landed grants, quarantine bad ones and upsert the
rest in the login service's form; only flags and times are stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import tokens as TK
from orderflow.session import fresh_dir


@dataclass
class TokenOutput:
    root: str
    ledger: str
    rejects: str


def run(spark: SparkSession, token_ledger: DataFrame, token_grants: DataFrame, out_dir: str | None = None) -> TokenOutput:
    root = out_dir or fresh_dir(spark, "token-ledger-sync")
    out = TokenOutput(root, f"{root}/ledger", f"{root}/rejects")
    TK.rejects(token_grants).write.mode("errorifexists").parquet(out.rejects)
    grants = TK.service_expiry(token_grants)
    TK.upsert(token_ledger, grants, clear_revocation=False).write.mode("errorifexists").parquet(out.ledger)
    return out
