"""Triage labels of landed responses, first match wins."""

import datetime as dt

from orderflow.operators import pages as P
from orderflow.session import prepare
from tests_support import PAGE_DDL

DETAIL_DDL = "order_id bigint, fetched_at timestamp_ntz, http_status int, body string"


def test_labels(spark):
    prepare(spark)
    t = dt.datetime(2026, 2, 1)
    cases = [
        (403, '{"blocked_by":"PolicyAgent","code":"PA_UNAUTHORIZED"}', "policy_blocked"),
        (403, '{"blocked_by":"policyagent","code":"PA_X"}', "auth"),
        (403, '{"blocked_by":"PolicyAgent","code":7}', "auth"),
        (403, '{"blocked_by":"PolicyAgent","code":"XX_PA_"}', "auth"),
        (403, "<html>forbidden</html>", "auth"),
        (401, '{"blocked_by":"PolicyAgent","code":"PA_X"}', "auth"),
        (429, None, "throttled"),
        (500, None, "transient"),
        (502, "", "transient"),
        (503, "{}", "transient"),
        (504, "x", "transient"),
        (501, "{}", "error"),
        (404, '{"message":"not found"}', "not_found"),
        (400, "{}", "error"),
        (200, "<html>", "ok"),
        (204, None, "ok"),
    ]
    pages = spark.createDataFrame([(1, 10, 0, i, t, s, b) for i, (s, b, _) in enumerate(cases)], PAGE_DDL)
    details = spark.createDataFrame([(5, t, 404, "{}")], DETAIL_DDL)
    got = {r["ref"]: r["label"] for r in P.triage(pages, details).collect()}
    assert {f"1/10/0/{i}": want for i, (_, _, want) in enumerate(cases)} | {"5": "not_found"} == got
