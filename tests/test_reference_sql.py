"""Jobs whose result SQL can state, compared with their DuckDB reference SQL."""

import glob
import os

import duckdb
import pytest

from orderflow import jobs
from orderflow.oracles import reference_sql

SQL = reference_sql()


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name, scale):
    folder = os.path.join(os.path.dirname(sf001), scale)
    df = getattr(jobs, name)(spark, folder)
    cols, want = duckdb_rows(folder, SQL[name])
    assert sorted(cols) == sorted(df.columns)
    index = [cols.index(c) for c in df.columns]
    want_rows = sorted((tuple(normal(r[i]) for i in index) for r in want), key=repr)
    got_rows = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
