"""The browsable namespace and the archive of billing reports."""

import hashlib
import os

import pytest
from orderflow.operators.browse import Namespace, narrowed, page_of


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def test_unsafe_names_and_tables_with_data_of_their_own_are_refused(spark, sf001):
    for name in ("elsewhere", "market place", "marketplace; DROP"):
        with pytest.raises(ValueError):
            Namespace(spark, name)
    space = Namespace(spark, "staging")
    with pytest.raises(ValueError):
        space.open("a.b")
    with pytest.raises(ValueError):
        space.page("order_lines", 0)
    space.register(sf001, ["token_ledger"], {})
    space.register(sf001, ["token_ledger"], {})  # the folder's table is registered anew
    spark.sql("CREATE TABLE staging.state_ledger USING parquet AS SELECT 1 AS own")
    with pytest.raises(ValueError):
        space.register(sf001, ["state_ledger"], {})
    assert spark.table("staging.state_ledger").count() == 1


@pytest.mark.parametrize("kind", ["long", "string"])
def test_deep_pages_are_found_by_counting(spark, kind):
    # Most keys lie close together, two far out; some are missing, and one is there many times.
    keys = [None] * 3 + [-2**63, *range(1000, 1200), *[1100] * 30, *range(10**12, 10**12 + 300, 3), 2**63 - 1]
    rows = [(k if kind == "long" or k is None else f"é{k}", i) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, f"k {kind}, i int").repartition(4)
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] if kind == "long" else r[0].encode()) if r[0] is not None else 0, r[1]))
    for offset in (0, 2, 100, 130, 225, 331, 400):
        assert list(map(tuple, page_of(df, ["k", "i"], offset, 7, most=20).collect())) == order[offset:offset + 7]
    if kind == "long":
        part, at = narrowed(df, "k", 300, 7, most=20)
        assert part.count() <= 20 and at < 20
