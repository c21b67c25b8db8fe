"""The order search source pages per slice and stops by the reported total."""

import datetime as dt
import json

import pytest

from orderflow import jobs
from orderflow.plans.search_replay import replay
from orderflow.session import fresh_dir
from orderflow.sources.order_search import OrderSearchReader, SlicePartition
from tests_support import PAGE_DDL


def page(total, n, start=0):
    body = {"results": [{"id": start + i} for i in range(n)]}
    if total is not None:
        body["paging"] = {"total": total}
    return json.dumps(body)


def test_paging_stops_by_total_and_missing_total(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [
        (1, 10, 0, 0, t, 200, page(120, 50)),
        (1, 10, 0, 50, t, 200, page(120, 50, 50)),
        (1, 10, 0, 100, t, 200, page(120, 20, 100)),
        (1, 10, 0, 150, t, 200, page(120, 5, 150)),
        (1, 10, 1, 0, t, 200, page(None, 50)),
        (1, 10, 1, 50, t, 200, page(None, 50, 50)),
        (2, 11, 0, 0, t, 200, page(80, 50)),
        (2, 11, 0, 50, t, 429, '{"status":429}'),
        (3, 12, 0, 0, t, 200, page(200, 50)),
        (3, 12, 0, 50, t, 500, None),
        (3, 12, 0, 100, t, 200, "{"),
        (3, 12, 0, 150, t, 200, page(200, 50, 150)),
    ]
    folder = fresh_dir(spark, "search-source")
    spark.createDataFrame(rows, PAGE_DDL).coalesce(1).write.parquet(f"{folder}/order_pages.parquet")
    out = jobs.order_search_source(spark, folder).collect()
    offsets = sorted({(r["seller_id"], r["slice"], r["page_offset"]) for r in out})
    assert offsets == [(1, 0, 0), (1, 0, 50), (1, 0, 100), (1, 1, 0), (2, 0, 0), (2, 0, 50),
                       (3, 0, 0), (3, 0, 50), (3, 0, 100), (3, 0, 150)]
    assert sum(1 for r in out if r["element"] is not None) == 50 + 50 + 20 + 50 + 50 + 100
    assert sorted(r["http_status"] for r in out if r["element"] is None) == [200, 429, 500]


def test_slices_tell_why_they_stopped(spark):
    early, late = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)
    rows = [
        (1, 1, 0, 0, early, 200, page("120", 50)), (1, 1, 0, 50, early, 200, page(" 120 ", 50)), (1, 1, 0, 100, early, 200, page(120, 20)),
        (2, 1, 0, 0, early, 200, page(500, 50)), (2, 1, 0, 50, early, 500, None), (2, 1, 0, 150, early, 200, page(500, 50)), (2, 1, 0, 75, early, 200, page(500, 1)),
        (3, 1, 0, 0, early, 200, page(500, 50)), (3, 1, 0, 50, early, 200, page(500, 0)), (3, 1, 0, 100, early, 200, page(500, 50)), (3, 1, 0, 100, late, 200, page(500, 50)),
        (4, 1, 0, 0, early, 403, "{}"),
        (5, 1, 0, 0, late, 200, page(60, 3)), (5, 1, 0, 0, early, 200, page(60, 50)), (5, 1, 0, 50, early, 200, page(60, 10)), (5, 1, 0, 50, late, 429, ""),
    ]
    found = {r["seller_id"]: tuple(r)[3:] for r in replay(spark, spark.createDataFrame(rows, PAGE_DDL)).collect()}
    assert found == {
        1: ("total_reached", 3, 120, [], 3, True),
        2: ("landing_ended", 2, 100, [75], 2, True),
        3: ("empty_page", 2, 50, [100], 2, True),
        4: ("landing_ended", 0, 0, [], 0, True),
        5: ("total_reached", 2, 13, [], 2, True),
    }


def test_replay_of_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        good = {}
        rows = spark.read.parquet(f"{folder}/order_pages.parquet").collect()
        for r in sorted(rows, key=lambda r: r["fetched_at"]):
            pages = good.setdefault((r["seller_id"], r["run_id"], r["slice"]), {})
            try:
                pages[r["page_offset"]] = json.loads(r["body"]) if r["http_status"] == 200 else 1 / 0
            except (ZeroDivisionError, ValueError, TypeError):
                pass
        expected = {}
        for key, pages in good.items():
            stop, read, orders = "landing_ended", [], 0
            for offset in sorted(o for o in pages if o % 50 == 0):
                doc = pages[offset] if isinstance(pages[offset], dict) else {}
                results = doc.get("results") if isinstance(doc.get("results"), list) else []
                read, orders = [*read, offset], orders + len(results)
                total = (doc.get("paging") or {}).get("total")
                if not results or offset + 50 >= int(total or 0):
                    stop = "total_reached" if results else "empty_page"
                    break
            expected[key] = (stop, len(read), orders, sorted(set(pages) - set(read)))
        assert {tuple(r)[:3]: tuple(r)[3:7] for r in jobs.order_search_source_replay(spark, folder).collect()} == expected


class Search:
    """A live search made up for the tests: 120 orders, of which the second page fails."""

    def __init__(self, options):
        pass

    def __call__(self, seller_id, run_id, slice_, offset, limit):
        return (500, None) if offset == 50 else (200, page(120, min(limit, 120 - offset), offset))


def test_a_live_search_goes_on_after_a_failed_page():
    options = {"fetcher": f"{__name__}:Search", "slices": "[[1, 2, 3]]"}
    reader = OrderSearchReader(options | {"on_error": "skip"})
    rows = list(reader.read(reader.partitions()[0]))
    assert [r[3] for r in rows if r[6] is None] == [50, None] and rows[-1][7:] == ("total_reached", 2, 70, [])
    with pytest.raises(RuntimeError):
        list(OrderSearchReader(options).read(reader.partitions()[0]))


def test_a_live_search_is_asked_again_after_429():
    answers = iter([(429, None), (429, None), (200, page(2, 2))])
    reader = OrderSearchReader({"fetcher": "unused:unused", "wait_seconds": "0"})
    status, body = reader._page(lambda *_: next(answers), SlicePartition(1, 1, 0), 0)
    assert status == 200 and len(json.loads(body)["results"]) == 2
