"""Identify languages with hyperdimensional profiles.

Every letter has a long random vector of +1 and -1.  Three letters in a row are bound
into one vector: the product of their letter vectors, the first shifted by two places
and the second by one, so that order counts.  The sum of these vectors over a text is
its profile, and the sum over all texts of a language is the language's prototype.  A
document gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import text_of, unused_name

DIMENSIONS = 512
LETTERS = 48  # 0 is the gap between words, 1 to 26 are a to z, further letters share the other codes
UNKNOWN = "und"
SEED = 11
SLICE = 2_000_000  # characters that are profiled together


def letter_codes() -> np.ndarray:
    """The letter code of every code point; letters of either case have the same one."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + (low * 7919 >> 3) % (LETTERS - 27)
    return codes


class Profiler:
    """Profiles of texts as sums of bound letter vectors."""

    def __init__(self, dimensions: int = DIMENSIONS):
        letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))
        self.codes, self.letters = letter_codes(), letters
        self.shifted = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        self.row_of = np.full(LETTERS ** 3, -1, np.int32)
        self.rows = np.zeros((0, dimensions), np.float32)

    def learn(self, triples: np.ndarray) -> None:
        """Bind the vectors of those letter triples that were not met before."""
        new = triples[self.row_of[triples] < 0]
        if len(new):
            first, second, third = new // LETTERS ** 2, new // LETTERS % LETTERS, new % LETTERS
            bound = self.shifted[0][first] * self.shifted[1][second] * self.letters[third]
            self.row_of[new] = np.arange(len(self.rows), len(self.rows) + len(new))
            self.rows = np.vstack([self.rows, bound.astype(np.float32)])

    def triples(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the text, letter triple and count, for the distinct triples of each text in turn."""
        codes = self.codes[np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)]
        # A triple belongs to the text of its middle letter; the gaps around a text serve both neighbours.
        owner = np.repeat(np.arange(len(texts) + 1), [1, *(len(t) + 1 for t in texts)]) - 1
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)  # one gap between words
        codes, owner = codes[keep].astype(np.int64), owner[keep]
        triple = codes[:-2] * LETTERS ** 2 + codes[1:-1] * LETTERS + codes[2:]
        inside = codes[1:-1] > 0
        found, counts = np.unique(owner[1:-1][inside] * LETTERS ** 3 + triple[inside], return_counts=True)
        return found // LETTERS ** 3, found % LETTERS ** 3, counts.astype(np.float32)

    def profiles(self, texts: list[str]) -> np.ndarray:
        """One profile for each text; all zero if it has no letter."""
        owner, triple, counts = self.triples(texts)
        self.learn(np.unique(triple))
        row = self.row_of[triple]
        out = np.zeros((len(texts), self.letters.shape[1]), np.float32)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        for i, (a, b) in enumerate(itertools.pairwise(bounds.tolist())):
            if b > a:
                out[i] = counts[a:b] @ self.rows[row[a:b]]
        return out


def _slices(texts: pd.Series) -> Iterator[pd.Series]:
    """Consecutive parts of ``texts`` with a bounded number of characters each, unless one text has more."""
    for _, part in texts.groupby(texts.str.len().cumsum() // SLICE):
        yield part


def language_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each language in ``labelled``: the sum of its documents' profiles, each of length 1.

    All rows with a language and a letter count.  Each task returns one partial sum
    for each language, and Spark adds these up by language and dimension."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = Profiler(), {}
        for batch in batches:
            for part in _slices(batch["text"]):
                profiles = profiler.profiles(part.tolist())
                profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)
                langs = batch.loc[part.index, "lang"].to_numpy()
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + profiles[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(len(total)), "value": total})

    rows = labelled.where(F.col(lang_col).isNotNull()).select(text_of(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sums = rows.mapInPandas(add_up, "lang string, dimension int, value double")
    total = sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas()  # languages x dimensions
    found = {lang: part.sort_values("dimension")["value"].to_numpy(np.float32) for lang, part in total.groupby("lang")}
    return {lang: vector for lang, vector in sorted(found.items()) if vector.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text",
             lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its cosine (0 to 1) with the prototype.

    What all prototypes have in common says nothing about the language and is taken
    off them before they are compared.  Texts without a letter, null ones included,
    are ``und`` with score 0.  Ties go to the first language by name.  Columns of
    these names are replaced.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values()] or np.zeros((0, DIMENSIONS)), np.float32)
    unit = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    special = unit - unit.mean(axis=0) if len(unit) > 1 else unit
    special = special / np.maximum(np.linalg.norm(special, axis=1, keepdims=True), 1e-9)

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for batch in batches:
            found = []
            for part in _slices(batch):
                profiles = profiler.profiles(part.tolist())
                length = np.linalg.norm(profiles, axis=1)
                best = (profiles @ special.T).argmax(axis=1) if len(unit) else np.zeros(len(part), int)
                cosine = (profiles * unit[best]).sum(axis=1) / np.maximum(length, 1e-9) if len(unit) else length * 0
                best = np.where(length > 0, best, len(prototypes))
                found.append(pd.DataFrame({"lang": names[best], "score": np.clip(cosine, 0, 1).astype(float)}))
            yield pd.concat(found) if found else pd.DataFrame({"lang": [], "score": []})

    mark = unused_name(docs, "identified")
    out = docs.withColumn(mark, run(text_of(text_col)))
    return out.withColumns({lang_col: F.col(mark)["lang"], score_col: F.col(mark)["score"]}).drop(mark)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row, from the checksum of its id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
