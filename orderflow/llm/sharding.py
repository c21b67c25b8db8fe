"""Shards of near-equal size through a fixed number of virtual slots.

Each record is hashed into one of a few thousand slots.  Only the bytes per slot
are added up, and a small map says which shard holds which slot.  The map is
stored with a version; balancing again edits it by moving whole slots, so the
records of all other slots stay where they are.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.llm.common import text_of

SLOTS = 4096
MAP_DDL = "version int, virtual_slot int, shard int"


def with_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32`` and ``virtual_slot`` of each record.

    A null text has no bytes.  Records without an id are spread by their text."""
    text = text_of(text_col)
    crc = F.crc32(text.cast("binary"))
    return docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("long"), crc)), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_totals(slotted: DataFrame) -> DataFrame:
    """Bytes and records per slot: at most one row for each slot, however large the table."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))


def plan_moves(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Slot to shard, with near-equal bytes on all ``shards``.

    Slots that ``current`` does not place, or places on a shard that is gone, go
    to the emptiest shard, largest first; empty ones are dealt out evenly.  Then slots move from the fullest to the
    emptiest shard as long as that narrows the gap between these two.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if shard < shards and slot in slot_bytes}
    load, held = [0] * shards, defaultdict(set)
    for slot, shard in placed.items():
        load[shard] += slot_bytes[slot]
        held[shard].add(slot)
    for slot in sorted(slot_bytes.keys() - placed.keys(), key=lambda s: (-slot_bytes[s], s)):
        shard = min(range(shards), key=lambda s: (load[s] if slot_bytes[slot] else len(held[s]), s))
        placed[slot] = shard
        load[shard] += slot_bytes[slot]
        held[shard].add(slot)
    while True:
        full, free = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[free]
        fitting = [s for s in held[full] if 0 < slot_bytes[s] < gap]
        if not fitting:
            return placed
        slot = min(fitting, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
        held[full].remove(slot)
        held[free].add(slot)
        load[full] -= slot_bytes[slot]
        load[free] += slot_bytes[slot]
        placed[slot] = free


def write_slot_map(spark: SparkSession, path: str, placed: dict[int, int], version: int) -> None:
    """Store one version of the map below ``path``; earlier versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(placed.items())]
    spark.createDataFrame(rows, MAP_DDL).coalesce(1).write.mode("append").parquet(path)


def has_slot_map(spark: SparkSession, path: str) -> bool:
    """Whether a map was ever stored at ``path``, in any store that Spark writes to."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, by default the latest."""
    stored = spark.read.schema(MAP_DDL).parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0] or 0
    return stored.where(F.col("version") == version)


def _bytes_of_slots(slotted: DataFrame, slots: int) -> dict[int, int]:
    """Bytes of each of the ``slots`` virtual slots, empty ones included."""
    return dict.fromkeys(range(slots), 0) | {r["virtual_slot"]: r["bytes"] for r in slot_totals(slotted).collect()}


def rebalance(slotted: DataFrame, path: str, shards: int, slots: int = SLOTS) -> int:
    """Edit the map stored at ``path`` for ``shards`` shards and the present sizes; returns the new version."""
    spark = slotted.sparkSession
    latest = read_slot_map(spark, path).collect()
    placed = plan_moves(_bytes_of_slots(slotted, slots), shards, {r["virtual_slot"]: r["shard"] for r in latest})
    version = latest[0]["version"] + 1 if latest else 1
    write_slot_map(spark, path, placed, version)
    return version


def place_by_map(slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Put every record into the shard that a stored map gives its slot, at a place of its own.

    Adds ``shard``, ``slot`` (the record's place in its shard, counted from 0 without
    gaps) and ``map_version``.  Places are counted within each virtual slot and shifted
    by the records of the shard's earlier slots, so no task sorts a whole shard."""
    records = {r["virtual_slot"]: r["records"] for r in slot_totals(slotted).collect()}  # one row a slot at most
    start, next_place = [], defaultdict(int)
    for row in slot_map.orderBy("virtual_slot").collect():
        start.append((row["virtual_slot"], row["shard"], next_place[row["shard"]], row["version"]))
        next_place[row["shard"]] += records.get(row["virtual_slot"], 0)
    starts = slotted.sparkSession.createDataFrame(start, "virtual_slot int, shard int, start long, map_version int")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (slotted.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within")).alias("slot"),
                    "virtual_slot", "map_version"))


def assign_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                  slots: int = SLOTS) -> DataFrame:
    """Put every record into one of ``shards`` shards of near-equal bytes and store the slot map at ``path``.

    A map that is stored there already is used as it is: records of later tables go where
    their slot lies, until :func:`rebalance` edits the map.  Returns the columns of
    :func:`with_slots` and :func:`place_by_map`.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    slotted = with_slots(docs, id_col, text_col, slots)
    if not has_slot_map(spark, path):
        write_slot_map(spark, path, plan_moves(_bytes_of_slots(slotted, slots), shards), 1)
    return place_by_map(slotted, read_slot_map(spark, path))
