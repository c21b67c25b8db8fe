"""The CSV export dialect, checked byte for byte against Python's csv writer."""

import csv
import datetime as dt
import glob
import io
import os
from decimal import Decimal

from orderflow.session import fresh_dir, local_path
from orderflow.sources import csv_export as X

SCHEMA = "id bigint, title string, amount decimal(18,2), at timestamp_ntz"


def expected_text(rows):
    out = io.StringIO()
    w = csv.writer(out, delimiter=",", quotechar='"', doublequote=True, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(["id", "title", "amount", "at"])
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return out.getvalue()


def test_dialect(spark):
    rows = [
        (1, "plain", Decimal("10.50"), dt.datetime(2026, 1, 2, 3, 4, 5)),
        (2, 'comma, "quote"', Decimal("0.00"), dt.datetime(2026, 1, 2, 3, 4, 5, 120000)),
        (3, "line\nbreak", None, None),
        (4, "  spaces  ", Decimal("-1.25"), dt.datetime(2026, 1, 2, 3, 4, 5, 1)),
        (5, "", Decimal("3.00"), None),
        (6, None, None, None),
        (7, "carriage\rreturn", Decimal("1.00"), None),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = fresh_dir(spark, "csv-dialect")
    X.write_csv(df, folder, single_file=True)
    parts = glob.glob(os.path.join(local_path(folder), "part-*"))
    assert len(parts) == 1
    data = open(parts[0], "rb").read()
    assert not data.startswith(b"\xef\xbb\xbf")
    text_rows = [
        (1, "plain", "10.50", "2026-01-02 03:04:05"),
        (2, 'comma, "quote"', "0.00", "2026-01-02 03:04:05.120000"),
        (3, "line\nbreak", None, None),
        (4, "  spaces  ", "-1.25", "2026-01-02 03:04:05.000001"),
        (5, "", "3.00", None),
        (6, None, None, None),
        (7, "carriage\rreturn", "1.00", None),
    ]
    assert data.decode("utf-8") == expected_text(text_rows)
    back = sorted(X.read_back(spark, folder, ["id", "title", "amount", "at"]).collect(), key=lambda r: int(r["id"]))
    assert back[2]["title"] == "line\nbreak" and back[1]["title"] == 'comma, "quote"'
