"""Near-duplicate documents by a join of MinHash signatures over inverted lists.

A document is the set of its five-word shingles.  Its signature has the smallest
hash value of the set under each of 40 hash functions; two documents agree in a
coordinate with a probability equal to their Jaccard similarity.  Documents are posted
under their coordinate-value pairs, rarest first: those who agree in enough
coordinates must meet in one of the first few lists, so the long lists are mostly
skipped.  Who meets is compared: first the number of agreeing coordinates, then the
full shingle sets.  Documents with the same set are one node throughout.  What is
already linked isn't compared again, and only the links that join groups leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_of, unused_name

COORDINATES = 40
MISSED = 1e-9  # the share of pairs just alike enough that may agree in too few coordinates to be compared
WORDS = 5
TILE = 2_000_000  # shingles that one task compares at once
REMEMBERED = 1_000_000  # words; then the memory is emptied
_STEP = 1 << 16


class _WordIds(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Shingle sets as sorted arrays of 64-bit hashes.  Letters A-Z are lower-cased, ASCII white space separates words."""

    def __init__(self, words: int = WORDS):
        random = np.random.default_rng(5)
        self.words, self.ids = words, _WordIds()
        self.places = random.integers(2 ** 63, size=words, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.functions = random.integers(2 ** 63, size=(COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Distinct shingles of ``text``; one of fewer words is a shingle as a whole."""
        words = text.encode().lower().split()
        if len(self.ids) > REMEMBERED:
            self.ids.clear()
        ids = np.fromiter(map(self.ids.__getitem__, words), np.uint64, len(words))
        n = min(self.words, len(ids))
        if not n:
            return ids
        mixed = np.full(len(ids) - n + 1, n, np.uint64)
        for i in range(n):
            mixed += ids[i:len(ids) - n + 1 + i] * self.places[i]
        mixed ^= mixed >> np.uint64(32)
        mixed *= self.places[0]
        mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _STEP):
            np.minimum(least, (shingles[start:start + _STEP] * self.functions).min(axis=1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (a 128-bit digest of the set) and ``signature`` of each whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "signature": [shingler.signature(s) if len(s) else None for s in sets]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")).mapInPandas(
        run, "doc_id long, n_shingles long, set_id binary, signature array<int>")


def least_matches(percent: int, missed: float = MISSED) -> int:
    """How many coordinates a pair must share to be compared, so that of pairs ``percent``
    alike no more than ``missed`` share fewer.  One coordinate at least is always needed:
    without any in common there is one such pair in 10^27 at 80 per cent."""
    alike, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += math.comb(COORDINATES, matches) * alike ** matches * (1 - alike) ** (COORDINATES - matches)
        if below > missed:
            return max(matches, 1)
    return COORDINATES


def meeting_places(nodes: DataFrame, matches: int) -> DataFrame:
    """Links (``a``, ``b``) that join all nodes which may agree in ``matches`` coordinates.

    Of each node's coordinate-value pairs, only as many of the rarest are posted as
    it takes for two such nodes to meet.  Values that a single node has come first
    and need no list.  Each list links its nodes to the smallest one."""
    values = nodes.select("node", F.posexplode("signature").alias("coordinate", "value"))
    # Both aggregates are stored, so that the joins with them can split a value that very many nodes have.
    shared = stored(values.groupBy("coordinate", "value").agg(F.count("*").alias("length")).where("length > 1"))
    met = values.join(shared, ["coordinate", "value"])
    mine = Window.partitionBy("node")
    prefix = COORDINATES - matches + 1
    alone = COORDINATES - F.count("*").over(mine)
    rank = F.row_number().over(mine.orderBy("length", "coordinate", "value"))
    posted = stored(met.withColumn("alone", alone).withColumn("rank", rank).where(F.col("rank") + F.col("alone") <= prefix)
                    .select("node", "coordinate", "value"))
    first = stored(posted.groupBy("coordinate", "value").agg(F.min("node").alias("first")))
    return posted.join(first, ["coordinate", "value"]).where("node <> first").select(
        F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that ``links`` (``a``, ``b``) has.

    Alternately links each node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until every component is a star around its smallest node.
    The number of rounds grows with the logarithm of a component's size."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _compare(left: list[int], right: list[int], sets: list[np.ndarray], signs: np.ndarray, percent: int,
             matches: int) -> Iterator[tuple[int, int]]:
    """Pairs of places, one of ``left`` and one of ``right``, that are alike and join two groups."""
    group = np.arange(len(sets))
    every, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbered, np.cumsum([len(s) for s in sets])[:-1])
    marked = np.zeros(len(every), bool)
    size = np.array([len(s) for s in sets])
    right = np.array(right)
    for one in left:
        agree = (signs[right] == signs[one]).sum(axis=1)
        others = right[(agree >= matches) & (group[right] != group[one])]
        # Sets whose sizes differ too much cannot be alike.
        others = others[100 * np.minimum(size[others], size[one]) >= percent * np.maximum(size[others], size[one])]
        if not len(others):
            continue
        marked[numbered[one]] = True
        for other in others.tolist():
            if group[other] == group[one]:
                continue
            common = int(np.count_nonzero(marked[numbered[other]]))
            if 100 * common >= percent * (size[one] + size[other] - common):
                group[group == group[other]] = group[one]
                yield one, other
        marked[numbered[one]] = False


def alike(docs: DataFrame, nodes: DataFrame, percent: int, matches: int, id_col: str, text_col: str) -> DataFrame:
    """Links (``a``, ``b``) between nodes of which the full sets are alike, enough to connect all that are.

    Candidates come in groups.  Small groups share a task; a group of more than
    ``TILE`` shingles is cut into blocks, and each pair of blocks is one task."""
    met = stored(connected(meeting_places(nodes, matches)))
    sized = met.join(nodes.select("node", "n_shingles", "signature"), "node")
    groups = sized.groupBy("component").agg(F.sum("n_shingles").alias("total")).withColumn("blocks", F.ceil(F.col("total") / TILE).cast("int"))
    bins = int((groups.agg(F.sum("total")).first()[0] or 0) // TILE) + 1
    placed = sized.join(groups, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), text_of(text_col).alias("text"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component") + bins)
    tiles = placed.join(texts, "node").withColumn("task", task).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "task", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "component", "node", "signature", "text")

    def run(tile: pd.DataFrame) -> pd.DataFrame:
        shingler, found = Shingler(), []
        for _, part in tile.groupby("component", sort=False):
            sets, names = [shingler.shingles(t) for t in part["text"]], part["node"].to_numpy()
            signs, block = np.stack(part["signature"].to_list()), part["block"].to_numpy()
            left = np.flatnonzero(block == part["low"].iloc[0]).tolist()
            right = np.flatnonzero(block == part["high"].iloc[0]).tolist()
            if left and right:
                found += [(names[a], names[b]) for a, b in _compare(left, right, sets, signs, percent, matches)]
        return pd.DataFrame(found, columns=["a", "b"])

    return tiles.groupBy("task", "low", "high").applyInPandas(run, "a long, b long")


def near_groups(docs: DataFrame, percent: int = 80, missed: float = MISSED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by shingle sets at least ``percent`` per cent alike.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, the document's own included) and ``kept`` (whether
    that is its own).  Null, empty and blank texts have no shingles and no links; nor
    have documents without an id.  Rows that share an id count as linked.  An empty
    table gives an empty result.  All links that are found are confirmed on the full sets;
    ``missed`` bounds the share of links that are not (see :func:`least_matches`).
    """
    rows = stored(signatures(docs, id_col, text_col))
    usable = rows.where("n_shingles > 0 and doc_id is not null")
    node_of = stored(usable.groupBy("set_id").agg(F.min("doc_id").alias("node")))
    nodes = stored(usable.join(node_of, "set_id").where("doc_id = node").dropDuplicates(["node"]).select("node", "n_shingles", "signature"))
    component = stored(connected(alike(docs, nodes, percent, least_matches(percent, missed), id_col, text_col)))
    labelled = node_of.join(component, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    found = rows.withColumn("set_id", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_id"))).join(
        labelled, "set_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id (see :func:`near_groups`)."""
    mark = unused_name(docs, "dropped_id")
    dropped = near_groups(docs, percent, id_col=id_col, text_col=text_col).where("not kept").select(F.col("doc_id").alias(mark)).distinct()
    return docs.join(dropped, docs[id_col] == dropped[mark], "left_anti")
