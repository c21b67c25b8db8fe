"""Toxicity of documents, learned from document labels by multiple-instance learning.

Labels mark whole documents, but it is single sentences that offend.  Each sentence
gets a probability from a logistic model over its words and word beginnings, and the
document's score is their noisy-or: the probability that at least one sentence
offends.  Training fits this score to the document labels, so the sentences sort
themselves out, and the same model then points at the offending ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import stored, text_of, unused_name

TRAINING_ROWS = 8_000  # labelled documents that a model is fitted on, at most
SAMPLE_PARTS = 32  # tasks that share the work on these
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
REMEMBERED = 500_000  # words; then the memory is emptied


def features(word: str) -> set[str]:
    """A word and, marked by a star, its first four and five letters, which inflected forms share."""
    return {word, *(word[:n] + "*" for n in (4, 5) if len(word) >= n)}


def sentences(text: str) -> list[str]:
    return [s for s in SENTENCE_END.split(text) if s.strip()]


@dataclass
class SentenceModel:
    """Weights of the features that count.  A sentence without any of them has probability 0."""

    weights: dict[str, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def _weight(self, word: str) -> float:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def sentence_scores(self, parts: list[str]) -> np.ndarray:
        known, totals = self.known, np.zeros(len(parts))
        for i, part in enumerate(parts):
            total = 0.0
            for word in set(WORD.findall(part.lower())):
                weight = known.get(word)
                total += self._weight(word) if weight is None else weight
            totals[i] = total
        return np.where(totals != 0, 1 / (1 + np.exp(-np.clip(totals + self.bias, -40, 40))), 0.0)

    def score(self, text: str) -> tuple[float, str | None]:
        """The document's noisy-or and its worst sentence, None if no sentence counts."""
        parts = sentences(text)
        each = self.sentence_scores(parts)
        if not each.any():
            return 0.0, None
        return float(-np.expm1(np.log1p(-np.minimum(each, 1 - 1e-12)).sum())), parts[int(each.argmax())].strip()


def sentence_features(text: str) -> list[set[str]]:
    """The features of each sentence of ``text``."""
    return [set().union(*map(features, set(WORD.findall(s.lower())))) for s in sentences(text)]


def _telling(sample: DataFrame, clean: int, toxic: int) -> list[str]:
    """Features whose share among toxic documents exceeds that among clean ones by more than chance would have it."""
    @F.pandas_udf("array<string>")
    def of_document(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(set().union(*sentence_features(text))))

    seen = sample.select("label", F.explode(of_document("text")).alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b"))
    a, b = F.col("a"), F.col("b")
    share = (a + b) / (clean + toxic)
    noise = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    return sorted(row["feature"] for row in seen.where((a + b >= 2) & (a / toxic - b / clean > 4 * noise)).collect())


def _hits(sample: DataFrame, names: list[str]) -> pd.DataFrame:
    """One row for each sentence with features in ``names``: document, label and the features' places in ``names``."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {name: i for i, name in enumerate(names)}
        for batch in batches:
            yield pd.DataFrame(
                [(id_, label, place, hits) for id_, label, text in zip(batch["id"], batch["label"], batch["text"])
                 for place, part in enumerate(sentence_features(text)) if (hits := sorted(number[f] for f in part & number.keys()))],
                columns=["id", "label", "place", "hits"])

    return sample.select("id", "label", "text").mapInPandas(
        find, "id string, label int, place int, hits array<int>").toPandas().sort_values(["id", "place"])


def fit(hits: pd.DataFrame, names: list[str], documents: int, steps: int = 400, rate: float = 0.1,
        penalty: float = 1e-4) -> SentenceModel:
    """Fit sentence weights so that the noisy-or over each document's sentences matches its label.

    ``documents`` counts all documents, those without any of the features included."""
    owner, found = pd.factorize(hits["id"])
    y = hits.groupby(owner)["label"].first().to_numpy(float)
    sentence = np.repeat(np.arange(len(hits)), hits["hits"].map(len))
    feature = np.concatenate(hits["hits"].to_list())
    theta, mean, square = np.zeros(len(names) + 1), 0.0, 0.0
    theta[-1] = -2.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[feature], len(owner)) + theta[-1]
        calm = np.bincount(owner, np.logaddexp(0, z), len(found))  # minus the logarithm of "no sentence offends"
        slope = np.where(y > 0, -1 / np.expm1(np.maximum(calm, 1e-6)), 1.0)
        by_sentence = slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, by_sentence[sentence], len(names)), by_sentence.sum()) / documents
        gradient += penalty * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return SentenceModel({n: float(w) for n, w in zip(names, theta) if abs(w) > 1e-3}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", most_rows: int = TRAINING_ROWS) -> SentenceModel:
    """Fit a model on at most ``most_rows`` labelled documents, chosen by the hash of their id.

    Texts stay on the executors; only the features that tell toxic documents apart and
    the sentences that have some come to the driver.  Rows without an id or a label are
    left out.  An id with both labels counts as toxic, and of several texts with one id
    the first in order counts.  Without labels of both kinds no sentence offends."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("string").alias("labelled_id")).agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows))
    sample = stored(docs.select(F.col(id_col).cast("string").alias("id"), text_of(text_col).alias("text"))
                    .join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
                    .repartition(SAMPLE_PARTS, "id")
                    .groupBy("id", "label").agg(F.min("text").alias("text")))
    count = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(count) < 2:
        return SentenceModel({}, 0.0)
    names = _telling(sample, count[0], count[1])
    hits = _hits(sample, names) if names else pd.DataFrame()
    return fit(hits, names, sum(count.values())) if len(hits) else SentenceModel({}, 0.0)


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text", score_col: str = "score",
                   sentence_col: str = "worst_sentence") -> DataFrame:
    """``docs`` with the score of each whole text (0 to 1) and its most offending sentence.

    Null, empty and wordless texts score 0 and have no such sentence.  Columns of
    these names are replaced."""
    @F.pandas_udf("score double, sentence string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(text) for text in texts], columns=["score", "sentence"])

    mark = unused_name(docs, "judged")
    out = docs.withColumn(mark, run(text_of(text_col)))
    return out.withColumns({score_col: F.col(mark)["score"], sentence_col: F.col(mark)["sentence"]}).drop(mark)
