"""Quality of documents, learned from labels with hashed word n-grams.

Words and runs of punctuation are the tokens of a text.  Single tokens and pairs of
neighbours are hashed into a fixed number of buckets, so no dictionary is kept and a
document is a short sparse vector of bucket counts, scaled to length 1.  A logistic
model over these buckets is trained one document at a time with the
follow-the-regularised-leader rule, which gives each bucket a learning rate of its own
and leaves the weights of untelling buckets at exactly 0.  The score of a document is
one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_of, unused_name

TRAINING_ROWS = 20_000  # labelled documents that a model is fitted on, at most
LEARNER_ROWS = 2_500  # of which one task learns from about so many
BITS = 18  # 2 to this power buckets; the constant term follows them
EPOCHS = 5
TOKEN = re.compile(r"\w+|[^\w\s]+|\n")
REMEMBERED = 1_000_000  # tokens; then the memory is emptied
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, with evenly spread bits
_TWICE = np.uint64(7 << 60)  # the pair of any token and itself


class _TokenHashes(dict):
    def __missing__(self, token: str) -> int:
        value = self[token] = xxhash.xxh3_64_intdigest(token.encode())
        return value


class Hasher:
    """Texts as sparse vectors: the buckets of their token n-grams, and values that make a vector of length 1."""

    def __init__(self) -> None:
        self.hashes = _TokenHashes()

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Buckets and values of ``text``, the constant term last; an empty text has that term only."""
        if len(self.hashes) > REMEMBERED:
            self.hashes.clear()
        tokens = TOKEN.findall(text)
        single = np.fromiter(map(self.hashes.__getitem__, tokens), np.uint64, len(tokens))
        pairs = single[:-1] * _MIX + single[1:]
        pairs ^= pairs >> np.uint64(31)
        pairs *= _MIX
        pairs[single[:-1] == single[1:]] = _TWICE
        grams = np.concatenate([single, pairs]) >> np.uint64(64 - BITS)
        buckets, counts = np.unique(grams.astype(np.int64), return_counts=True)
        return np.append(buckets, 1 << BITS), np.append(counts / max(np.linalg.norm(counts), 1.0), 1.0)


@dataclass
class Leader:
    """The state of the follow-the-regularised-leader rule: adjusted gradient sums and squared gradient sums."""

    sums: np.ndarray
    squares: np.ndarray
    rate: float = 1.0
    sparsity: float = 0.05  # a bucket whose sum stays below this has weight 0

    @classmethod
    def start(cls) -> Leader:
        return cls(np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1))

    def weights(self, buckets: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums, pace = self.sums[buckets], self.rate / (1 + np.sqrt(self.squares[buckets]))
        return np.where(np.abs(sums) <= self.sparsity, 0.0, (np.sign(sums) * self.sparsity - sums) * pace)

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(buckets)
        slope = (_logistic(weights @ values) - label) * values
        before = self.squares[buckets]
        after = before + slope * slope
        self.sums[buckets] += slope - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[buckets] = after


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _epoch(sample: DataFrame, leader: Leader, learners: int) -> Leader:
    """Let every learner go on from ``leader`` with its own rows and return their mean.

    Changes are added up by Spark bucket by bucket, so the driver gets one row a bucket
    at most, however many rows and learners there are."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, own = Hasher(), Leader(leader.sums.copy(), leader.squares.copy())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own.learn(*hasher(text), label)
        moved = np.flatnonzero(own.squares != leader.squares)
        yield pd.DataFrame({"bucket": moved, "sums": (own.sums - leader.sums)[moved],
                            "squares": (own.squares - leader.squares)[moved]})

    change = sample.select("text", "label").mapInPandas(learn, "bucket long, sums double, squares double").groupBy(
        "bucket").agg(F.sum("sums").alias("sums"), F.sum("squares").alias("squares")).toPandas()
    after = Leader(leader.sums.copy(), leader.squares.copy())
    after.sums[change["bucket"]] += change["sums"] / learners
    after.squares[change["bucket"]] += change["squares"] / learners
    return after


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_rows: int = TRAINING_ROWS, epochs: int = EPOCHS) -> np.ndarray:
    """The weight of every bucket and of the constant term, fitted on at most ``most_rows`` labelled documents.

    These are chosen by the hash of their id.  Rows without an id or a label of 0 or 1
    are left out; an id with both labels counts as good, and of several texts with one
    id the first in order counts.  Without any labelled document all weights are 0,
    so that every text scores one half."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("string").alias("labelled_id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows))
    chosen = stored(chosen)
    learners = -(-chosen.count() // LEARNER_ROWS)
    leader = Leader.start()
    if learners:
        # One row a document, dealt to the learners by the hash of its id and taken in the order of another hash.
        sample = stored(docs.select(F.col(id_col).cast("string").alias("id"), text_of(text_col).alias("text"))
                        .join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
                        .groupBy("id", "label").agg(F.min("text").alias("text"))
                        .repartition(learners, "id").sortWithinPartitions(F.crc32(F.col("id").cast("binary")), "id"))
        for _ in range(epochs):
            leader = _epoch(sample, leader, learners)
    return leader.weights()


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that each whole text is good.

    Null, empty and blank texts get the score of the constant term alone.  A column
    named ``score_col`` is replaced."""
    telling = np.flatnonzero(weights)
    sparse = telling, weights[telling]

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher, dense = Hasher(), np.zeros((1 << BITS) + 1)
        dense[sparse[0]] = sparse[1]
        for texts in batches:
            vectors = (hasher(text) for text in texts)
            yield pd.Series([float(_logistic(dense[buckets] @ values)) for buckets, values in vectors], dtype=float)

    mark = unused_name(docs, "judged")
    return docs.withColumn(mark, run(text_of(text_col))).withColumn(score_col, F.col(mark)).drop(mark)
