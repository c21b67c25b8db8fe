"""Landed search responses read back through the order search source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions import json as J
from orderflow.operators import monitoring as M
from orderflow.operators import pages as P
from orderflow.session import arrow_location, fresh_dir
from orderflow.sources import order_search

KEY = list(order_search.SLICE_KEY)


def deal_pages(order_pages: DataFrame, folder: str) -> None:
    """Write the landed pages to ``folder``, each slice whole and in page order in one file.

    A page is good if it was answered and its body parses.  Of several copies of a page,
    the latest good one counts, else the latest.  Pages are shuffled once, by their slice."""
    good = (P.triage_label(F.col("http_status"), F.col("body")) == "ok") & J.parse("body").isNotNull()
    pages = order_pages.repartition(*KEY).select(*KEY, "page_offset", "fetched_at", "http_status", "body", good.alias("good"))
    copies = Window.partitionBy(*KEY, "page_offset").orderBy(F.desc("good"), F.desc("fetched_at"))
    (pages.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").select(*KEY, "page_offset", "http_status", "good", "body")
     .sortWithinPartitions(*KEY, "page_offset").write.mode("errorifexists").parquet(folder))


def read_landed(spark: SparkSession, order_pages: DataFrame) -> DataFrame:
    """The landed pages as the search source reads them; failed pages are skipped."""
    folder = fresh_dir(spark, "landed-slices")
    deal_pages(order_pages, folder)
    order_search.register(spark)
    return spark.read.format("order_search").option("landed", arrow_location(folder)).option("on_error", "skip").load()


def replay(spark: SparkSession, order_pages: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Why each slice stopped, and whether it read as many pages as its reported total calls for.

    The orders read are written with their arrival position, below ``out_dir``."""
    root = out_dir or fresh_dir(spark, "search-replay")
    rows = read_landed(spark, order_pages)
    kind = F.when(F.col("stop").isNotNull(), "slice").otherwise("order")
    rows.withColumn("kind", kind).write.mode("errorifexists").partitionBy("kind").parquet(root)
    slices = spark.read.schema(f"{order_search.SCHEMA}, kind string").parquet(root).filter("kind = 'slice'")
    planned = M.page_plan(order_pages).select(*KEY, F.col("landed_pages").cast("bigint").alias("planned_pages"))
    return slices.join(planned, KEY).select(
        *KEY, "stop", "pages_read", "orders", F.array_sort("unread_offsets").alias("unread_offsets"), "planned_pages",
        (F.col("pages_read") == F.col("planned_pages")).alias("agrees"))
