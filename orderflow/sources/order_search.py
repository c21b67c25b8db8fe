"""The remote order search as a Spark data source.

A slice is what one run asks of one seller's orders in one time range.  Its pages of 50
orders are asked for at offsets 0, 50, 100 and so on.  After a page that was answered,
the slice stops with ``empty_page`` if the page has no orders, and with ``total_reached``
if the next offset is not below the page's ``paging.total``.  Every slice ends with one
row that tells why it stopped, how many pages and orders were read, and which landed
pages were not asked for.

Live searches: option ``fetcher`` is an importable ``module:callable`` that, given the
source options, returns ``fetch(seller_id, run_id, slice, offset, limit) -> (http_status,
body)``.  Option ``slices`` (JSON list of [seller, run, slice]), or a ``slices(options)``
method of the fetcher, names the slices, one input partition each.  A page answered with
429 is asked for again (options ``retries``, ``wait_seconds``).

Landed searches: option ``landed`` is a folder that ``orderflow.plans.search_replay``
has dealt the landed pages to.  Each file holds whole slices in page order and is one
input partition, so every page is read once, and no partition looks at another's pages.

With ``on_error`` set to ``skip`` a failed page gives one row without an element and the
slice goes on: with its next landed page, or, live, as long as the last total allows.

    spark.dataSource.register(OrderSearchSource)
    spark.read.format("order_search").option("landed", folder).load()
"""

from __future__ import annotations

import importlib
import json
import re

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SIZE = 50
SCHEMA = (
    "seller_id bigint, run_id bigint, slice int, page_offset int, http_status int, pos int, element string, "
    "stop string, pages_read bigint, orders bigint, unread_offsets array<int>"
)
SLICE_KEY = ("seller_id", "run_id", "slice")
PAGES_AT_ONCE = 64  # landed pages that a task holds


class SlicePartition(InputPartition):
    """One slice of a live search."""

    def __init__(self, seller_id: int, run_id: int, slice_: int):
        super().__init__((seller_id, run_id, slice_))
        self.seller_id, self.run_id, self.slice = seller_id, run_id, slice_


class FilePartition(InputPartition):
    """One file of landed slices."""

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def register(spark) -> None:
    """Register the source; it is shipped to the Python workers by value, so they
    need not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(OrderSearchSource)


def whole_number(value) -> int | None:
    """A JSON number without its fraction, or text of digits; None for anything else."""
    if isinstance(value, str):
        return int(value) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", value) else None
    try:
        return int(value)
    except (TypeError, ValueError, OverflowError):
        return None


class Slice:
    """What was read of one slice so far."""

    def __init__(self, seller_id: int, run_id: int, slice_: int, page_size: int):
        self.key, self.page_size = (seller_id, run_id, slice_), page_size
        self.stop, self.pages, self.orders, self.total, self.unread = None, 0, 0, 0, []

    def failed(self, offset: int, status: int):
        return (*self.key, offset, status, None, None, None, None, None, None)

    def answered(self, offset: int, status: int, doc):
        """One row per order of a page; decides whether the slice goes on."""
        doc = doc if isinstance(doc, dict) else {}
        results, paging = doc.get("results"), doc.get("paging")
        results = results if isinstance(results, list) else []
        self.total = (whole_number(paging.get("total")) if isinstance(paging, dict) else None) or 0
        self.pages, self.orders = self.pages + 1, self.orders + len(results)
        if not results:
            self.stop = "empty_page"
        elif offset + self.page_size >= self.total:
            self.stop = "total_reached"
        for pos, element in enumerate(results):
            text = json.dumps(element, ensure_ascii=False, separators=(",", ":"))
            yield (*self.key, offset, status, pos, text, None, None, None, None)

    def end(self, stop: str):
        """The row that closes the slice; ``stop`` says why if no page has ended it."""
        return (*self.key, None, None, None, None, self.stop or stop, self.pages, self.orders, self.unread)


class OrderSearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.page_size = int(self.options.get("page_size", PAGE_SIZE))
        self.skip = self.options.get("on_error", "fail") == "skip"
        self.retries = int(self.options.get("retries", 5))
        self.wait_seconds = float(self.options.get("wait_seconds", 1))

    def _fetcher(self):
        module, _, name = self.options["fetcher"].partition(":")
        return getattr(importlib.import_module(module), name)

    def partitions(self):
        if "fetcher" in self.options:
            given = self.options.get("slices")
            slices = json.loads(given) if given else self._fetcher().slices(self.options)
            return [SlicePartition(int(s), int(r), int(c)) for s, r, c in slices]
        from pyarrow import fs

        store, folder = fs.FileSystem.from_uri(self.options["landed"])
        return [FilePartition(f.path) for f in store.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")]

    def read(self, partition: InputPartition):
        return self._live(partition) if isinstance(partition, SlicePartition) else self._landed(partition.path)

    def _fail(self, offset: int, status: int) -> None:
        if not self.skip:
            raise RuntimeError(f"order search page at offset {offset} failed with {status}")

    def _page(self, fetch, partition: SlicePartition, offset: int):
        """One page; when the search asks for fewer calls (429), wait longer each time and ask again."""
        import time

        for attempt in range(self.retries + 1):
            status, body = fetch(partition.seller_id, partition.run_id, partition.slice, offset, self.page_size)
            if status != 429 or attempt == self.retries:
                return status, body
            time.sleep(self.wait_seconds * 2 ** attempt)

    def _live(self, partition: SlicePartition):
        fetch = self._fetcher()(self.options)
        state, offset = Slice(partition.seller_id, partition.run_id, partition.slice, self.page_size), 0
        while not state.stop:
            status, body = self._page(fetch, partition, offset)
            try:
                doc = json.loads(body) if status == 200 else None
            except (TypeError, ValueError):
                doc = None
            if doc is None:
                self._fail(offset, status)
                yield state.failed(offset, status)
            else:
                yield from state.answered(offset, status, doc)
            offset += self.page_size
            if doc is None and offset >= state.total:
                break
        yield state.end("page_failed")

    def _landed(self, path: str):
        """Slice after slice of one file, of which only a few pages are held at a time."""
        import pyarrow.parquet as pq
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.options["landed"])
        state = None
        with store.open_input_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(batch_size=PAGES_AT_ONCE):
                for page in batch.to_pylist():
                    key = tuple(page[c] for c in SLICE_KEY)
                    if state is None or key != state.key:
                        if state:
                            yield state.end("landing_ended")
                        state = Slice(*key, self.page_size)
                    offset, good = page["page_offset"], page["good"]
                    if state.stop or offset < 0 or offset % self.page_size:
                        state.unread += [offset] if good else []
                    elif good:
                        yield from state.answered(offset, page["http_status"], json.loads(page["body"]))
                    else:
                        self._fail(offset, page["http_status"])
                        yield state.failed(offset, page["http_status"])
        if state:
            yield state.end("landing_ended")


class OrderSearchSource(DataSource):
    @classmethod
    def name(cls):
        return "order_search"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return OrderSearchReader(self.options)
