"""CSV export in one fixed dialect, and reading exported files back.

Dialect: UTF-8 without byte-order mark, one header line of the column names,
',' between fields, '\\n' line ends; a field holding ',', '"', CR or LF is quoted
with '"' and inner quotes are doubled; white space is kept; NULL and empty text
are both an empty field.  Integers are digits, decimals keep their scale and
timestamps read 'yyyy-MM-dd HH:mm:ss' plus '.ffffff' when the microseconds are
not zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def timestamp_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' from the value's own text (no time-zone shift)."""
    s = ts.cast("string")
    frac = F.regexp_extract(s, r"\.(\d+)$", 1)
    return F.when(
        s.isNotNull(),
        F.concat(F.substring(s, 1, 19), F.when(frac != "", F.concat(F.lit("."), F.rpad(frac, 6, "0"))).otherwise(F.lit(""))),
    )


def as_text(df: DataFrame) -> DataFrame:
    """Every column rendered as the dialect's text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(timestamp_text(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV files in the dialect to a new folder ``path``."""
    out = as_text(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Exported files read back with every field as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .options(header="true", sep=",", quote='"', escape='"', multiLine="true", encoding="UTF-8",
                 ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def single_csv_file(spark: SparkSession, folder: str, file_name: str) -> str:
    """Move the one part file of ``folder`` (written by ``write_csv(single_file=True)``)
    to ``folder/file_name`` and return its path."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(src_dir, file_name)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not name the export file {file_name}")
    return target.toString()


def file_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """One row per physical line of one file, split at '\\n' (1 = first line)."""
    whole = spark.read.option("wholetext", "true").text(path)
    lines = whole.select(F.posexplode(F.split(F.col("value"), "\n")).alias("idx", "line"), F.col("value"))
    # A final line end leaves one empty piece after it, which is not a line.
    last = F.size(F.split(F.col("value"), "\n")) - 1
    return lines.filter(~((F.col("idx") == last) & (F.col("line") == ""))).select(
        F.lit(file_name).alias("file_name"),
        (F.col("idx") + 1).cast("int").alias("line_no"),
        "line",
    )
