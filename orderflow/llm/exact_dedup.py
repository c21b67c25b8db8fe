"""Exact duplicates by naming text blocks with integers.

A text is cut into blocks of a fixed number of bytes.  All distinct blocks are
sorted and numbered, so every block becomes an integer name.  Then neighbouring
names are paired, the distinct pairs are sorted and numbered in turn, and so on
until one name is left for each text.  Two texts get the same last name exactly
if they are equal: names stand for whole blocks, not for hash values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_of, unused_name, without_white_space

BLOCK_BYTES = 4096


def _number(distinct: DataFrame, *order: str) -> DataFrame:
    """Number the rows of ``distinct`` in sorted order within each partition; numbers are never used twice."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Replace ``block`` by its integer name.

    Names find their way back to the texts by a short digest of the block, so
    block contents are shuffled once only.  Where different blocks share a
    digest, the digest's names are dealt out again by the blocks' own order.
    """
    rest = [c for c in blocks.columns if c != "block"]
    names = stored(
        _number(blocks.select("block").distinct(), "block").select(digest(F.col("block")).alias("digest"), "name"))
    shared = names.groupBy("digest").agg(F.sort_array(F.collect_list("name")).alias("names")).where("size(names) > 1")
    keyed = blocks.withColumn("digest", digest(F.col("block")))
    if shared.isEmpty():
        return keyed.drop("block").join(names, "digest").select(*rest, "name")
    alone = keyed.drop("block").join(names.join(shared, "digest", "left_anti"), "digest").select(*rest, "name")
    clashing = keyed.join(shared, "digest")
    order = (clashing.groupBy("digest").agg(F.array_sort(F.collect_set("block")).alias("sorted"), F.first("names").alias("names"))
             .select(F.explode(F.arrays_zip("sorted", "names")).alias("x")).select("x.sorted", "x.names"))
    return alone.unionByName(
        clashing.drop("names").join(order.toDF("block", "name"), "block").select(*rest, "name"))


def name_texts(texts: DataFrame, key: list[str], text: str, block_bytes: int = BLOCK_BYTES,
               digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``texts`` with its ``key`` columns and ``level`` and ``name``.

    Texts are equal exactly if both ``level`` (how often names were paired) and
    ``name`` are.  ``key`` must identify a row; its columns may be null.  An
    empty text is one empty block.
    """
    raw = F.col(text).cast("binary")
    count = F.greatest(F.lit(1), F.ceil(F.length(raw) / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
    blocks = texts.select(F.struct(*key).alias("key"), count.alias("left"), F.posexplode(cut).alias("pos", "block"))
    names = stored(_name_blocks(blocks, digest))
    done, level = [], 0
    while True:
        done.append(names.where("left = 1").select("key", F.lit(level).alias("level"), "name"))
        names = names.where("left > 1")
        if names.isEmpty():
            break
        half = F.floor(F.col("pos") / 2).cast("int")
        even = F.col("pos") % 2 == 0
        pairs = names.groupBy("key", half.alias("pos")).agg(
            F.ceil(F.first("left") / 2).cast("int").alias("left"),
            F.max(F.when(even, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b"))
        pairs = stored(pairs)
        named = stored(_number(pairs.select("a", "b").distinct(), "a", "b"))
        names = stored(pairs.join(named, ["a", "b"]).select("key", "left", "pos", "name"))
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("key.*", "level", "name")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = BLOCK_BYTES, digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the group's document
    with the most characters, then the smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space.  A null text is an empty
    one.  Rows that repeat both id and text count as one document.  Of documents
    without an id at most one stays, and only if its group has no other of its
    length.  An empty table gives an empty result.
    """
    plain = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).select(
        "doc_id", F.char_length("text").alias("n_chars"), without_white_space(F.col("text")).alias("text"))
    plain = plain.select("doc_id", "n_chars", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    rows = name_texts(plain, ["doc_id", "n_chars", "digest"], "text", block_bytes, digest).distinct()
    # The longest original stays; among equals the smallest id, which is the largest when negated.
    best = F.max(F.struct("n_chars", F.col("doc_id").isNotNull().alias("known"), (-F.col("doc_id")).alias("minus")))
    rows = stored(rows)
    # Stored, so that the join can split a group that holds a large part of all documents.
    groups = stored(rows.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size")))
    keep = -F.col("best.minus")
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", keep.alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(keep) & (F.col("n_chars") == F.col("best.n_chars"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, with its own columns (see :func:`exact_groups`)."""
    key = unused_name(docs, "row_key")
    kept = exact_groups(docs, id_col, text_col).where("kept")
    kept = kept.select(F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256").alias(key))
    digest = F.sha2(without_white_space(text_of(text_col)), 256)
    keyed = docs.withColumn(key, F.concat_ws(":", F.col(id_col).cast("string"), digest))
    # A row that was there several times still is; the join has brought its copies together.
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*docs.columns)
