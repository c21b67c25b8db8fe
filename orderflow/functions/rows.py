"""Row identity for de-duplicating landed rows without shuffling their bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landed columns that hold whole response bodies or files.
LONG_COLUMNS = ("body", "content")


def digest(col: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes (or of binary), as 64 hex characters; NULL
    stays NULL, so NULL and '' remain different."""
    return F.sha2(col, 256)


def identity(df: DataFrame, long_columns: Sequence[str] = LONG_COLUMNS) -> list[Column]:
    """The columns of ``df`` with every long column replaced by its digest.

    Grouping on these counts identical rows together exactly as grouping on the
    columns themselves, short of a SHA-256 collision, while the shuffle carries 64
    characters per long value instead of the value."""
    return [
        digest(F.col(c)).alias(f"_{c}_digest") if c in long_columns else F.col(c)
        for c in df.columns
    ]
