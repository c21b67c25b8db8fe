"""Values at the edge of what the cleaning rules accept; all inputs are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderflow.functions import clean as C
from orderflow.functions import json as J


@pytest.mark.parametrize("text, whole", [
    ('{"results":[]} trailing', False), ('{"a":1}{"b":2}', False), ("12 34", False), ("1,2", False), ("", False), ("{", False),
    ('{"a":[1,2]}', True), (" [1] \n", True), ('"text"', True), ("null", True), ("12", True), (None, False),
])
def test_only_one_complete_json_value_parses(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(J.parse("t").isNotNull().alias("ok"), F.to_json(J.parse("t")).alias("v")).first()
    assert row["ok"] == whole
    if whole:
        assert row["v"] == text.strip().replace(" ", "")


def test_integers_are_cut_not_rounded(spark):
    given = {"2.9999999": 2, "-2.9999999999999999999999": -2, ".5": 0, "7.": 7, "1.5e1": 15, " 12 ": 12, ".": 0, "x": 0, "": 0}
    rows = spark.createDataFrame([(k,) for k in given], "t string")
    found = {
        r["t"]: r["n"] for r in rows.select("t", C.lenient_integer(J.parse(F.concat(F.lit('"'), "t", F.lit('"')))).alias("n")).collect()}
    assert found == given


def test_times_with_a_line_end_or_beyond_the_calendar_are_null(spark):
    rows = spark.createDataFrame([("2026-01-15",), ("2026-01-15\n",)], "t string").select(C.utc_from_text("t").isNull().alias("x"))
    assert [r["x"] for r in rows.collect()] == [False, True]
    epochs = spark.createDataFrame([("0",), ("99999999999999999",), ("-99999999999999999",)], "t string")
    assert [r[0] for r in epochs.select(C.epoch_seconds_text("t")).collect()] == [dt.datetime(1970, 1, 1), None, None]
    long = spark.createDataFrame([(60,), (2**62,), (-(2**62),)], "s long").select(C.add_seconds(F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"), "s"))
    assert [r[0] for r in long.collect()] == [dt.datetime(2026, 1, 1, 0, 1), None, None]
