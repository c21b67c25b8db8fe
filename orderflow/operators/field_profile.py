"""Which fields do JSON documents carry, of which types, and since when?"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions import json as J

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}
_COUNTS = pa.schema([
    ("path", pa.string()), ("type", pa.string()), ("occurrences", pa.int64()), ("elements", pa.int64()),
    ("first_seen", pa.timestamp("us")), ("last_seen", pa.timestamp("us")),
])


def fields(document: str) -> Counter:
    """How often each (path, type) occurs in one JSON text, at every depth."""
    found = Counter()
    # Integers may have more digits than Python converts by default; only their type counts.
    waiting = [("$", json.loads(document, parse_int=float))]
    while waiting:
        path, value = waiting.pop()
        found[path, _TYPES[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", member) for member in value]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fields of each batch of (fetched_at, document), added up within the batch."""
    for batch in batches:
        totals = {}
        for seen, document in zip(batch["fetched_at"].to_pylist(), batch["document"]):
            for field, n in fields(document.as_py()).items():
                occurrences, elements, first, last = totals.get(field, (0, 0, seen, seen))
                totals[field] = occurrences + n, elements + 1, min(first, seen), max(last, seen)
        columns = zip(*[(*field, *counts) for field, counts in totals.items()]) if totals else [[]] * len(_COUNTS)
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, _COUNTS)], schema=_COUNTS)


def field_profile(elements: DataFrame) -> DataFrame:
    """Every path and type of value in the elements ``e``, with how many values and elements
    have it and when the first and last of them were fetched.

    Documents nest to any depth, which no column expression can follow, so Python walks them,
    a batch at a time.  Only the counts of a batch are shuffled.  Spark writes a number beyond
    the range of doubles as the text "Infinity", so it counts as a string."""
    counts = elements.select("fetched_at", J.compact("e").alias("document")).mapInArrow(
        _count, "path string, type string, occurrences bigint, elements bigint, first_seen timestamp_ntz, last_seen timestamp_ntz")
    return counts.groupBy("path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("elements").alias("elements"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
