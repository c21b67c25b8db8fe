"""Ranked lexical search: the best documents of every query item, by exact integer scores.

The items' words are looked up in every document, which leaves a short list of words and
counts for each.  From these come the word frequencies and with them the weights.  Then
each task goes through its documents block by block.  For one item, a bitmap of the
documents that hold a word is laid over the others, so that every document gets the mask
of the item's words that it holds.  Documents with the same mask form a group, and no
score in a group can exceed what the mask's words bring at most in this block.  Groups are
scored in descending order of this bound, until it falls below the worst score that is
still among the best: the other groups, nearly all documents, are never scored.

Word weight, length factor and score are whole numbers, so results are the same everywhere.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_of

TOP = 50
BLOCK_WORDS = 500_000  # words of items that are searched for at once; more items take further passes
MERGERS = 64  # groups that the tasks' best documents of one item are first dealt to
# ASCII letters, in lower case, and digits make words, as do all bytes of other characters; the rest becomes a blank.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def words(text: str) -> list[bytes]:
    """The words of ``text`` in order, in UTF-8."""
    return text.encode().translate(_WORD_BYTES).split()


@dataclass
class Items:
    """Query items by number, each a list of places in ``vocabulary``."""

    vocabulary: dict[bytes, int]
    words: dict[int, list[int]]


def _item_words(items: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The items, numbered, and their distinct words, one row for each."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(i, word) for i, text in zip(batch["item"], batch["text"]) for word in set(words(text))]
            yield pd.DataFrame(found, columns=["item", "word"])

    # Rows that share an id are one item.
    named = stored(items.select(F.col(id_col).alias("item_id")).distinct().withColumn("item", F.monotonically_increasing_id()))
    texts = items.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(named, F.col("id").eqNullSafe(F.col("item_id")))
    return named, stored(texts.select("item", "text").mapInPandas(split, "item long, word binary").distinct())


def count_item_words(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``length`` (all words) and the places in ``vocabulary`` of the words it holds, with their ``counts``.

    Documents without any word are left out.  One without an id is not ``known`` and has id 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, known, text in zip(batch["doc_id"], batch["known"], batch["text"]):
                counts = Counter(words(text))
                hits = counts.keys() & vocabulary.keys()
                if counts:
                    rows.append((doc_id, known, counts.total(), [vocabulary[w] for w in hits], [counts[w] for w in hits]))
            yield pd.DataFrame(rows, columns=["doc_id", "known", "length", "places", "counts"])

    doc_id = F.col(id_col).cast("long")
    return docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("known"), text_of(text_col).alias("text")).mapInPandas(
        run, "doc_id long, known boolean, length long, places array<int>, counts array<int>")


class Block:
    """Some documents, inverted: for every word, the documents that hold it and what one unit of weight brings there."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, places: list[np.ndarray], counts: list[np.ndarray], corpus: tuple[int, int]):
        documents, total = corpus
        held = np.array([len(p) for p in places])
        place, count = np.concatenate(places).astype(np.int64), np.concatenate(counts).astype(np.int64)
        damping = 50 + 50 * length.astype(np.int64) * documents // total  # 50 for no words, 100 for a document of mean length
        gain = 10 ** 9 * count // (1000 * count + 20 * np.repeat(damping, held))
        order = np.argsort(place, kind="stable")
        self.ids, owner, gain = ids, np.repeat(np.arange(len(ids)), held)[order], gain[order]
        found, starts = np.unique(place[order], return_index=True)
        bounds = itertools.pairwise([*starts.tolist(), len(order)])
        self.holders = {p: (owner[a:b], gain[a:b], int(gain[a:b].max())) for p, (a, b) in zip(found.tolist(), bounds)}

    def best(self, item: list[int], weights: list[int], so_far: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` ids and scores of ``so_far`` and these documents together."""
        held = [(weights[p], *self.holders[p]) for p in item if p in self.holders and weights[p] > 0]
        if not held:
            return so_far
        # One bit for each word.  Of more than 64 words, some share a bit, which then counts for all of them.
        masks, worth = np.zeros(len(self.ids), np.uint64), [0] * 64
        for i, (weight, owners, _, most) in enumerate(held):
            masks[owners] |= np.uint64(1 << i % 64)
            worth[i % 64] += weight * most
        matched = np.flatnonzero(masks)
        distinct, group = np.unique(masks[matched], return_inverse=True)
        limit = np.zeros(len(distinct), np.int64)
        for bit, value in enumerate(worth[:len(held)]):
            limit += (distinct >> np.uint64(bit) & np.uint64(1)).astype(np.int64) * value
        # Documents by descending limit of their group; those of a group stay together.
        matched, limit = matched[order := np.argsort(-limit[group], kind="stable")], limit[group][order]
        ids, scores = so_far
        start, step = 0, 2 * top
        while start < len(matched):
            least = scores[-1] if len(scores) == top else 1
            end = min(start + step, int(np.searchsorted(-limit, -least, side="right")))
            if end <= start:
                break
            some = np.sort(matched[start:end])
            score = np.zeros(len(some), np.int64)
            for weight, owners, gain, _ in held:
                at = np.minimum(np.searchsorted(owners, some), len(owners) - 1)
                score += np.where(owners[at] == some, weight * gain[at], 0)
            ids, scores = np.append(ids, self.ids[some[score > 0]]), np.append(scores, score[score > 0])
            first = np.lexsort((ids, -scores))[:top]
            ids, scores = ids[first], scores[first]
            start, step = end, 2 * step
        return ids, scores


def _best_of_tasks(counted: DataFrame, items: Items, weights: list[int], corpus: tuple[int, int], top: int) -> DataFrame:
    """``item``, ``doc_id`` and ``score`` of each task's best documents for each item."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        best = defaultdict(lambda: (none, none))
        for batch in batches:
            if len(batch):
                block = Block(batch["doc_id"].to_numpy(), batch["length"].to_numpy(), batch["places"].to_list(),
                              batch["counts"].to_list(), corpus)
                for item, places in items.words.items():
                    best[item] = block.best(places, weights, best[item], top)
        for item, (ids, scores) in best.items():
            yield pd.DataFrame({"item": item, "doc_id": ids, "score": scores})

    return counted.where("known and size(places) > 0").mapInPandas(run, "item long, doc_id long, score long")


def _search_block(docs: DataFrame, items: Items, top: int, id_col: str, text_col: str) -> DataFrame:
    counted = stored(count_item_words(docs, items.vocabulary, id_col, text_col))
    corpus = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    held = dict(counted.select(F.explode("places").alias("place")).groupBy("place").count().collect())  # one row a word of the items
    weights = [math.floor(1000 * math.log((2 * corpus[0] + 2) / (2 * held.get(p, 0) + 1))) for p in range(len(items.vocabulary))]
    return _best_of_tasks(counted, items, weights, tuple(corpus), top)


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A word weighs floor(1000 ln((2 N + 2) / (2 df + 1))), where df of the N documents
    with any word hold it.  A document's score adds up, over the item's distinct words,
    weight times 10^9 tf / (1000 tf + 20 m), where m grows with the document's length
    against the mean.  Equal scores go by ascending id.  Only scores above 0 count, so an
    item may have fewer documents, or none.  Null and empty texts have no words.  Documents
    without an id count in N and df but are never returned.  Rows of
    ``items`` that share an id are one item; each row of ``docs`` is a document of its own.
    Items are searched for in blocks of about ``block_words`` words.
    """
    named, by_word = _item_words(items, item_col, item_text_col)
    blocks = -(-by_word.count() // block_words)
    found = None
    for block in range(blocks):
        part = by_word.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        vocabulary = {word: i for i, word in enumerate(sorted(set(map(bytes, part["word"]))))}
        lists = defaultdict(list)
        for item, word in zip(part["item"].tolist(), part["word"]):
            lists[item].append(vocabulary[bytes(word)])
        best = _search_block(docs, Items(vocabulary, dict(lists)), top, id_col, text_col)
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    some = Window.partitionBy("item", "merger").orderBy(*order)
    merged = found.withColumn("merger", F.pmod(F.xxhash64("doc_id"), F.lit(MERGERS))).withColumn("place", F.row_number().over(some))
    ranked = merged.where(F.col("place") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).join(named, "item").select("item_id", "rank", "doc_id", "score")
