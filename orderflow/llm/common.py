"""Small helpers that the text operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.session import fresh_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one Parquet table per name."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str) -> Column:
    """The text itself; a missing text counts as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def without_white_space(text: Column) -> Column:
    """The text less every blank, tab, line feed, vertical tab, form feed and return."""
    return F.translate(text, " \t\n\v\f\r", "")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it, in any letter case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of the vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and written to a new folder below the session's checkpoint folder, read back.

    Later steps start from the written rows, so a lost executor costs no more than its own tasks."""
    spark = df.sparkSession
    path = fresh_dir(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """``df``, computed once, for joining to a large table: broadcast if it has at most ``most_rows`` rows.

    A larger one is joined by an ordinary shuffle, whose hot keys adaptive execution splits."""
    df = stored(df)
    return F.broadcast(df) if df.count() <= most_rows else df
