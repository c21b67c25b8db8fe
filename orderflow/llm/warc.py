"""Web archives (WARC): write pages as records, and read archives as a Spark data source.

Reading plans one partition a file.  Filters on the record's type, id and target and
on the header columns are pushed down: a record's headers are parsed first, and the
payload of an unwanted record is skipped, not decoded.
"""

from __future__ import annotations

import datetime as dt
import gzip
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull,
                                    StringStartsWith)

from orderflow.llm.common import text_of

LEAST_SHARED = 100  # bytes from which equal payloads are stored once
COLUMNS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}


class _File(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


def _holds(condition: Filter, value: str | None) -> bool:
    if isinstance(condition, EqualTo):
        return value is not None and value == condition.value
    if isinstance(condition, In):
        return value is not None and value in condition.value
    if isinstance(condition, StringStartsWith):
        return value is not None and value.startswith(condition.value)
    return (value is None) == isinstance(condition, IsNull)


class WarcReader(DataSourceReader):
    """Reads the records of every archive below ``path``; ``payload`` = "false" leaves all payloads out."""

    def __init__(self, options: dict):
        self.path, self.with_payload = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            column = condition.attribute[0] if len(getattr(condition, "attribute", ())) == 1 else None
            if column in COLUMNS and isinstance(condition, (EqualTo, In, StringStartsWith, IsNull, IsNotNull)):
                self.wanted.append((COLUMNS[column].lower(), condition))
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        files = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [_File(f.path) for f in sorted(files, key=lambda f: -f.size)
                if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def read(self, partition: _File) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.value) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.value.endswith(".gz") else raw
            for headers, size in self._records(stream, partition.value):
                if all(_holds(condition, headers.get(name)) for name, condition in self.wanted):
                    block = stream.read(size) if self.with_payload else None
                    if block is None:
                        stream.seek(size, 1)
                    elif len(block) < size:
                        raise ValueError(f"{partition.value}: the last record is cut off")
                    elif headers.get("content-type", "").startswith("application/http"):
                        block = block.partition(b"\r\n\r\n")[2]
                    yield (*(headers.get(name.lower()) for name in COLUMNS.values()), block)
                else:
                    stream.seek(size, 1)
                stream.seek(4, 1)  # two line ends close a record

    @staticmethod
    def _records(stream, path: str) -> Iterator[tuple[dict[str, str], int]]:
        """Headers, by lower-case name, and block size of each record; the caller moves past the block."""
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: no WARC record where one should start: {line[:40]!r}")
            headers = {}
            while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, int(headers["content-length"])


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row a record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in COLUMNS) + ", payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``.  Turns on filter push-down for Python data sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_shared: int = LEAST_SHARED) -> None:
    """Write one record per page into compressed archives below ``path``, which must be new.

    Of pages with equal payloads of at least ``least_shared`` bytes the one with the
    smallest id is a response, and the others are revisits, which refer to it and
    hold no payload.  A null payload is an empty one.  Pages without an id are
    responses.  Spark writes the files, so ``path`` can be in any store it knows.
    """
    html = text_of(html_col)
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"), html.alias("html"),
                        F.octet_length(html).alias("bytes"), F.sha2(html, 256).alias("digest"))
    first = rows.where(F.col("bytes") >= least_shared).groupBy("digest").agg(F.min("order").cast("string").alias("first"))
    rows = rows.join(first, "digest", "left")
    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column, F.lit("")), F.lit(">"))
    header = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn(F.col("id"))), header("WARC-Date", F.lit(now)),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        header("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
        header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), header("X-Payload-Length", F.col("bytes").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n\r"))  # the line end that Spark adds completes the record
    rows.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)
