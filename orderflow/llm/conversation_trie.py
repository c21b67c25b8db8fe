"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share the nodes of these turns.  Totals of
subtrees are found by tree contraction, in rounds of joins whose number grows with the
logarithm of the number of turns, not with the length of the longest conversation.  A round first
rakes: all leaves are taken off and added to their parents.  Then it compresses: out of
chains of nodes with a single child, every second node or so is taken out, and the weight
it carried is kept on the edge that closes the gap.  When only the root is left, the nodes
that compressing took out are put back, last ones first, each with its child's total plus
the weight in between.

A conversation may hold any share of all turns, and a node any share of all conversations:
neither is ever brought into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_of

CHUNK = 4096  # ids that are joined to one piece of a list


def numbered(rows: DataFrame, group: str, *order: str | Column) -> DataFrame:
    """``rows`` with ``part`` and ``place``, the place in its group by ``order``, from 1.

    All rows are sorted at once, so a large group lies in several parts; a group's rows in
    one part follow each other, and only their number is added up across parts."""
    ordered = stored(rows.orderBy(group, *order).withColumn("at", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(ordered.groupBy(group, "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                    .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return ordered.join(starts, [group, "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before") + 1).drop(
        "at", "first", "n", "before")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn with its ``depth`` and two 64-bit names each of the prefix that it ends and of the one before it.

    A prefix is named by the exclusive or of its turns' hash values, which contain their
    place; so names need no walk along the conversation."""
    placed = numbered(turns, "conv_id", "turn", "digest")
    keyed = stored(placed.select(
        "conv_id", "part", F.col("place").alias("depth"), "n_bytes",
        *[F.xxhash64(F.lit(seed), "place", "digest").alias(name) for seed, name in enumerate("ab")]))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(keyed.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b")).select(
        "conv_id", "part", *[F.coalesce(F.bit_xor(f"all_{n}").over(earlier), F.lit(0)).alias(f"past_{n}") for n in "ab"]))
    found = keyed.withColumns({f"{n}_here": F.bit_xor(n).over(so_far) for n in "ab"}).join(carried, ["conv_id", "part"])
    found = found.withColumns({f"prefix_{n}": F.col(f"{n}_here").bitwiseXOR(F.col(f"past_{n}")) for n in "ab"})
    return found.select("conv_id", "depth", "n_bytes", "prefix_a", "prefix_b",
                        *[F.col(f"prefix_{n}").bitwiseXOR(F.col(n)).alias(f"before_{n}") for n in "ab"])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, itself included.

    ``tree`` has one row per node: ``node``, ``parent`` (null at the root), ``depth`` and the values."""
    lowest = lambda depth: F.col(depth).bitwiseAND(-F.col(depth))  # its lowest bit that is set
    live = tree.select("node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"), *values,
                       *[F.lit(0).cast("long").alias(f"edge_{v}") for v in values])
    raked, taken_out = [], []
    while True:
        children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n"), F.max(F.struct("node", "depth")).alias("child"))
        known = stored(live.join(children, "node", "left"))
        leaves = known.where("n is null")
        raked.append(leaves.select("node", *values))
        if known.where("n is not null").isEmpty():
            break
        sums = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(f"edge_{v}")).alias(f"sum_{v}") for v in values])
        inner = known.where("n is not null").join(sums, "node", "left").withColumns(
            {v: F.col(v) + F.coalesce(f"sum_{v}", F.lit(0)) for v in values})
        # In a chain, nodes go whose depth has a lower last bit than both neighbours'; so no two neighbours go at once.
        mine, above, below = lowest("depth"), lowest("parent_depth"), lowest("child.depth")
        lower = lambda other, name: (mine < other) | ((mine == other) & (F.col("node") < F.col(name)))
        going = (F.col("n") == 1) & F.col("gone").isNull() & F.col("parent").isNotNull() & (
            (F.col("parent_depth") == 0) | lower(above, "parent")) & lower(below, "child.node")
        inner = inner.withColumn("going", F.coalesce(going, F.lit(False)))
        moves = inner.where("going").select(
            F.col("child.node").alias("node"), F.col("parent").alias("new_parent"), F.col("parent_depth").alias("new_depth"),
            *[F.col(v).alias(f"own_{v}") for v in values], *[F.col(f"edge_{v}").alias(f"above_{v}") for v in values])
        kept = ["node", "parent", "depth", "parent_depth", *values, *[f"edge_{v}" for v in values]]
        moved = stored(inner.where("not going").select(*kept).join(moves, "node", "left"))
        # A node that went has its child's total, its own value and what lay on the edge between them.
        taken_out.append(moved.where("new_parent is not null").select(
            F.col("parent").alias("gone"), "node", *[(F.col(f"edge_{v}") + F.col(f"own_{v}")).alias(f"more_{v}") for v in values]))
        live = moved.select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", F.coalesce("new_depth", "parent_depth").alias("parent_depth"), *values,
            *[(F.col(f"edge_{v}") + F.coalesce(F.col(f"own_{v}") + F.col(f"above_{v}"), F.lit(0))).alias(f"edge_{v}") for v in values])
    # The child of a node that went in one round was still there after it, so only later rounds' totals are looked at.
    totals = raked.pop()
    for out, leaves in zip(reversed(taken_out), reversed(raked)):
        back = out.join(totals, "node").select(F.col("gone").alias("node"), *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values])
        totals = totals.unionByName(leaves)
        if not out.isEmpty():
            totals = totals.unionByName(stored(back))
    return totals


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Ids are joined to pieces first; only these pass through one task for each node, one after the other."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = state = None
        for batch in batches:
            done = []
            for at, piece in zip(batch["node"].tolist(), batch["piece"]):
                if at != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            yield pd.DataFrame(done, columns=["node", "digest"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "digest"])

    chunk = F.floor((F.col("place") - 1) / CHUNK).alias("chunk")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = numbered(ends, "node", "conv_id").groupBy("node", chunk).agg(ids.alias("piece"))
    return pieces.repartition("node").sortWithinPartitions("node", "chunk").mapInPandas(run, "node long, digest string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conv_id`` is the smallest of its conversations and ``parent_conv_id`` that of the
    beginning one turn shorter.  ``n_convs`` counts conversations, ``n_children`` the
    beginnings one turn longer, ``n_leaves`` those in the subtree that none continues,
    and ``saved_tokens`` the UTF-8 bytes of text that the subtree's nodes spare by being stored once.
    ``ends_sha256`` is the digest of the ids of the conversations that end here, in
    ascending order and joined by commas.

    Turns go by ``turn_col``, null first, then by their contents.  A null role or text is
    an empty one.  ``conversations`` names further conversations, which may have no turn.
    Rows without a conversation id are left out.  Repeated turns count each time.  Without
    any conversation there is no row.
    """
    role, text = text_of(role_col), text_of(text_col)
    keyed = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    by_turn = stored(prefixes(keyed))
    last = by_turn.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix_a", "prefix_b")).alias("end"))
    if conversations is not None:
        named = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv_id")).distinct()
        last = named.join(last, "conv_id", "full")
    none = F.lit(0).cast("long")
    last = stored(last.select("conv_id", *[F.coalesce(f"end.{c}", none).alias(c) for c in ("depth", "prefix_a", "prefix_b")]))
    name = ["depth", "prefix_a", "prefix_b"]
    nodes = by_turn.groupBy(*name, "before_a", "before_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[none.alias(c) for c in (*name, "before_a", "before_b")], "conv_id", "n_convs", none.alias("n_bytes"))
    nodes = stored(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix_a").alias("before_a"), F.col("prefix_b").alias("before_b"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(above, ["depth", "before_a", "before_b"], "left"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    totals = subtree_totals(nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = id_digests(last.join(nodes.select("node", *name), name).select("node", "conv_id"))
    return nodes.join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
