"""Rows of landed tables that several tests build."""

import datetime as dt
import json

PAGE_DDL = (
    "seller_id bigint, run_id bigint, slice int, page_offset int, fetched_at timestamp_ntz, "
    "http_status int, body string"
)


def page_rows(spark, *pages, seller_id=1, status=200):
    """order_pages rows: each page is a list of elements (or a raw body string)."""
    rows = []
    for i, page in enumerate(pages):
        body = page if isinstance(page, str) else json.dumps({"results": page, "paging": {"total": len(page)}})
        rows.append((seller_id, 100 + i, 0, 0, dt.datetime(2026, 2, 1, 12, 0, i), status, body))
    return spark.createDataFrame(rows, PAGE_DDL)
