"""Table browsing: validated full scans and numbered pages of stored tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow import schemas
from orderflow.session import fresh_dir

# Namespaces a browser may open: the staging and core layers and the stored
# marketplace tables.
ALLOWED_NAMESPACES = ("staging", "core", "marketplace")
DEFAULT_NAMESPACE = "marketplace"
_NAME = re.compile(r"[A-Za-z0-9_]+")

DEFAULT_LIMIT = 50
MAX_LIMIT = 5000

# Unique key of each stored table, used to order pages.
TABLE_KEYS = {
    "synced_orders": ["order_id"],
    "synced_order_items": ["order_id", "item_id", "variation_id"],
    "token_ledger": ["seller_id"],
    "state_ledger": ["state_hash"],
    "order_lines": ["order_id", "item_id", "variation_id"],
}

# Reporting views of a namespace, as queries over its tables ({ns}).
VIEWS = {
    "order_lines": """SELECT i.*, o.seller_id, o.status, o.date_created
        FROM {ns}.synced_order_items i LEFT JOIN {ns}.synced_orders o ON o.order_id = i.order_id""",
}


def check_name(namespace: str, table: str, allowed: Sequence[str] = ALLOWED_NAMESPACES) -> None:
    """Fail unless the namespace is allowed and the table name is [A-Za-z0-9_]+ in full."""
    if namespace not in allowed:
        raise ValueError(f"namespace not allowed: {namespace!r}")
    if not isinstance(table, str) or _NAME.fullmatch(table) is None:
        raise ValueError(f"invalid table name: {table!r}")


def check_page(page: int, limit: int) -> int:
    """Offset of a 1-based page; fails for a limit outside 1..5000 or a negative offset."""
    if limit < 1 or limit > MAX_LIMIT:
        raise ValueError(f"limit must be within 1..{MAX_LIMIT}")
    offset = (page - 1) * limit
    if offset < 0:
        raise ValueError("offset must not be negative")
    return offset


class TableCatalog:
    """Namespaces mapped to folders of ``{table}.parquet`` tables."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, str], allowed: Sequence[str] = ALLOWED_NAMESPACES):
        self.spark = spark
        self.folders = dict(folders)
        self.allowed = tuple(allowed)

    def scan(self, namespace: str, table: str) -> DataFrame:
        """Every row and column of the table, after the name checks."""
        check_name(namespace, table, self.allowed)
        if namespace not in self.folders:
            raise ValueError(f"unknown namespace: {namespace!r}")
        reader = self.spark.read
        ddl = schemas.ALL.get(table)
        if ddl is not None:
            reader = reader.schema(ddl)
        return reader.parquet(f"{self.folders[namespace].rstrip('/')}/{table}.parquet")

    def page(self, namespace: str, table: str, page: int = 1, limit: int = DEFAULT_LIMIT,
             keys: Sequence[str] | None = None) -> DataFrame:
        """Rows offset+1 .. offset+limit of the table in ascending unique-key order."""
        offset = check_page(page, limit)
        df = self.scan(namespace, table)
        order = list(keys or TABLE_KEYS.get(table) or df.columns)
        return page_of(df, order, offset, limit)


# Rows that are sorted to find a page; pages further in are first narrowed down by counting.
SORTED_AT_ONCE = 100_000
RANGES = 64


def _place(df: DataFrame, key: str) -> Column | None:
    """A whole number that grows with ``key``: the key itself or, for text, its first seven bytes."""
    kind = df.schema[key].dataType
    if isinstance(kind, T.StringType):
        start = F.rpad(F.hex(F.substring(F.col(key).cast("binary"), 1, 7)), 14, "0")
        return F.conv(start, 16, 10).cast("bigint")
    return F.col(key).cast("bigint") if isinstance(kind, T.IntegralType) else None


def narrowed(df: DataFrame, key: str, offset: int, limit: int, most: int = SORTED_AT_ONCE) -> tuple[DataFrame, int]:
    """The rows among which the page at ``offset`` lies, by ranges of ``key``, and its offset there.

    Rows are counted per range of the key, which reads that column only; then the range
    that holds the page is divided again, until at most ``most`` rows are left or all have
    one key.  So a deep page costs a few counts and the sort of a small range."""
    place = _place(df, key)
    while place is not None and offset + limit > most:
        rows, bounds = df.agg(F.count(F.lit(1)), F.percentile_approx(place, [i / RANGES for i in range(1, RANGES)], 10_000)).first()
        if rows <= most or not bounds:
            break
        bounds = sorted(set(bounds))
        below = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]), lambda b: b <= place))
        counts = df.groupBy(F.when(place.isNull(), -1).otherwise(below).alias("range")).count().collect()  # RANGES + 1 rows at most
        passed, held = 0, {}
        for number, count in sorted(map(tuple, counts)):
            if not held and passed + count <= offset:
                passed += count
            elif passed + sum(held.values()) < offset + limit:
                held[number] = count
        if not held:
            return df.limit(0), 0
        if sum(held.values()) == rows:
            break
        # On a number the condition reaches the scan, which skips row groups outside the range.
        first, last = min((n for n in held if n >= 0), default=None), max(held)
        inside = F.lit(last >= 0)
        if first:
            inside = inside & (place >= bounds[first - 1])
        if 0 <= last < len(bounds):
            inside = inside & (place < bounds[last])
        df, offset = df.filter(inside | F.col(key).isNull() if -1 in held else inside & F.col(key).isNotNull()), offset - passed
    return df, offset


def page_of(df: DataFrame, keys: Sequence[str], offset: int, limit: int, most: int = SORTED_AT_ONCE) -> DataFrame:
    """A stable slice of ``df`` ordered by ``keys`` (NULLs first, ascending)."""
    df, offset = narrowed(df, keys[0], offset, limit, most)
    ordered = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


class Namespace:
    """Stored tables and reporting views registered in Spark's catalogue, to be listed and opened by name."""

    def __init__(self, spark: SparkSession, name: str = DEFAULT_NAMESPACE, allowed: Sequence[str] = ALLOWED_NAMESPACES):
        check_name(name, "any", allowed)
        self.spark, self.name, self.allowed = spark, name, tuple(allowed)

    def register(self, folder: str, tables: Sequence[str], views: Mapping[str, str] = VIEWS) -> None:
        """Register ``{folder}/{table}.parquet`` for every name in ``tables``, and the views over them.

        An earlier registration of the same name is replaced.  Its data stays: only tables
        that Spark keeps no data of are ever replaced."""
        spark = self.spark
        for name in (*tables, *views):
            check_name(self.name, name, self.allowed)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{fresh_dir(spark, self.name)}'")
        for table in tables:
            known = f"{self.name}.{table}"
            if spark.catalog.tableExists(known):
                if spark.catalog.getTable(known).tableType != "EXTERNAL":
                    raise ValueError(f"{known} is not a registered folder and stays as it is")
                spark.sql(f"DROP TABLE {known}")
            location = f"{folder.rstrip('/')}/{table}.parquet".replace("'", "\\'")
            spark.sql(f"CREATE TABLE {known} ({schemas.ALL[table]}) USING parquet LOCATION '{location}'")
        for view, query in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{view} AS {query.format(ns=self.name)}")

    def open(self, name: str) -> DataFrame:
        """Every row of one table or view, after the name checks."""
        check_name(self.name, name, self.allowed)
        return self.spark.table(f"{self.name}.{name}")

    def page(self, name: str, page: int = 1, limit: int = DEFAULT_LIMIT) -> DataFrame:
        """One numbered page of a table or view in unique-key order."""
        offset = check_page(page, limit)
        df = self.open(name)
        return page_of(df, TABLE_KEYS.get(name) or df.columns, offset, limit)

    def contents(self, names: Sequence[str], limit: int = DEFAULT_LIMIT) -> DataFrame:
        """Name, type, number of columns, rows and pages of each of ``names``."""
        out = None
        for name in names:
            df = self.open(name)
            kind = "VIEW" if self.spark.catalog.getTable(f"{self.name}.{name}").tableType == "VIEW" else "BASE TABLE"
            one = df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"), F.lit(kind).alias("type"), F.lit(len(df.columns)).alias("columns"), "rows",
                F.ceil(F.col("rows") / limit).alias("pages"))
            out = one if out is None else out.unionByName(one)
        return out
