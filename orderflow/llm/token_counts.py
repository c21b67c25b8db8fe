"""Count tokens with a finite-state transducer that reads all characters in parallel.

The rules that split a text into words are compiled into a deterministic
transducer over a dozen character classes.  Its transitions say where words end:
before the character read or before the one ahead of it.  A stretch of text acts
on the transducer as a map from entry to exit state.  There are few such maps, and
the compiler numbers them and tabulates their products, so the text can be cut into
chunks: each chunk's map is computed alone, a prefix scan composes the maps into the
state in which each chunk starts, and one more pass marks the ends of words.  Each
word's token count is then taken from the vocabulary's merges and remembered.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.bpe import ByteBPE
from orderflow.llm.common import text_of

# Classes of characters; the letters that make up contractions are classes of their own.
END, LETTER, STMD, R, V, L, E, NUMBER, QUOTE, OTHER, BLANK, SPACE = range(12)
# States: nothing read; within letters, digits or marks; after a quote that starts a word, alone or with r, v or l;
# after a contraction; after one or several white-space characters, the last of them a blank or another.
STATES = ["start", "letters", "digits", "marks", "quote", "quote_r", "quote_v", "quote_l", "whole",
          "blank", "space", "blanks", "spaces"]
BREAK, BREAK_BEFORE = 1, 2  # a word ends before this character, before the one ahead of it
CHUNK = 256  # characters
SLICE = 4_000_000  # characters that are read together


def _opens(kind: int) -> str:
    """The state after the first character of a word."""
    return {END: "start", NUMBER: "digits", QUOTE: "quote", OTHER: "marks", BLANK: "blank", SPACE: "space"}.get(kind, "letters")


def _step(state: str, kind: int) -> tuple[str, int]:
    """Next state and the ends of words that reading a character of class ``kind`` reveals."""
    run = {"letters": "letters", "digits": "digits", "quote": "marks", "marks": "marks"}.get(_opens(kind))
    if state == "quote":
        if kind == STMD:
            return "whole", 0
        if kind in (R, V, L):
            return {R: "quote_r", V: "quote_v", L: "quote_l"}[kind], 0
    if (state, kind) in (("quote_r", E), ("quote_v", E), ("quote_l", L)):
        return "whole", 0
    if state in ("quote_r", "quote_v", "quote_l"):  # no contraction: the letter starts a word of its own
        return ("letters", BREAK_BEFORE) if run == "letters" else (_opens(kind), BREAK | BREAK_BEFORE)
    if state in ("blank", "space", "blanks", "spaces"):
        if kind in (BLANK, SPACE):
            return ("blanks" if kind == BLANK else "spaces"), 0
        if kind == END:
            return "start", BREAK
        ahead = BREAK_BEFORE if state in ("blanks", "spaces") else 0  # the last white space leaves its run
        return (run, ahead) if state in ("blank", "blanks") else (_opens(kind), BREAK | ahead)
    if run and run == {"quote": "marks"}.get(state, state):
        return run, 0
    return _opens(kind), BREAK


class WordTransducer:
    """The compiled transducer, with the products of all maps that stretches of text can have."""

    def __init__(self):
        number = {name: i for i, name in enumerate(STATES)}
        steps = [[_step(state, kind) for kind in range(12)] for state in STATES]
        self.next = np.array([[number[state] for state, _ in row] for row in steps], np.uint8)
        self.marks = np.array([[marks for _, marks in row] for row in steps], np.uint8)
        letters = [tuple(self.next[:, kind].tolist()) for kind in range(12)]
        maps = {tuple(range(len(STATES))): 0}  # the empty stretch
        for first in (queue := list(maps)):
            for then in letters:
                both = tuple(then[s] for s in first)
                if both not in maps:
                    maps[both] = len(maps)
                    queue.append(both)
        table = np.array(list(maps))
        self.after = np.array([[maps[tuple(then[s] for s in first)] for then in letters] for first in maps], np.int32)
        self.product = np.array([[maps[tuple(row)] for row in table[:, first]] for first in table], np.int32)
        self.from_start = table[:, 0]
        self.kinds = np.full(0x110000, OTHER, np.uint8)
        every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
        for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
            self.kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind
        for characters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), ("'", QUOTE), (" ", BLANK)):
            self.kinds[[ord(c) for c in characters]] = kind

    def word_starts(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places in ``codes`` at which a word starts; ``ends`` are the places of marks that end a text."""
        kinds = self.kinds[codes]
        kinds[ends] = END
        chunks = np.pad(kinds, (0, -len(kinds) % CHUNK)).reshape(-1, CHUNK).T.copy()
        maps = np.zeros(chunks.shape[1], np.int32)
        for column in chunks:
            maps = self.after[maps, column]
        reach = 1
        while reach < len(maps):  # prefix scan: each map comes to cover twice as many chunks
            maps[reach:] = self.product[maps[:-reach], maps[reach:]]
            reach *= 2
        state = np.concatenate([[0], self.from_start[maps[:-1]]]).astype(np.uint8)
        marks = np.empty_like(chunks)
        for i, column in enumerate(chunks):
            marks[i] = self.marks[state, column]
            state = self.next[state, column]
        marks = marks.T.ravel()[:len(kinds)]
        starts = (marks & BREAK).astype(bool)
        starts[:-1] |= (marks[1:] & BREAK_BEFORE).astype(bool)
        return np.flatnonzero(starts)


class TokenCounter:
    """Token counts of whole texts under the vocabulary at ``path``."""

    def __init__(self, path: str):
        self.model, self.transducer = ByteBPE(path), WordTransducer()
        self.counts: dict[str, int] = {}

    def _count_words(self, words: list[str]) -> np.ndarray:
        new = set(words) - self.counts.keys()
        if new:
            if len(self.counts) + len(new) > 1_000_000:
                self.counts, new = {}, set(words)
            self.counts.update(self.model.word_counts(new))
        return np.fromiter(map(self.counts.__getitem__, words), np.int64, len(words))

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; the vocabulary's special strings count as one each."""
        parts = [self.model.special_mark.split(text)[::2] if any(m in text for m in self.model.special) else [text] for text in texts]
        owner = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
        flat = list(itertools.chain.from_iterable(parts))
        joined = "\0".join(["", *flat, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *(len(p) + 1 for p in flat)])
        starts = self.transducer.word_starts(codes, ends)
        starts = np.union1d(starts, ends)
        cuts = starts.tolist()
        words = [joined[a:b] for a, b in zip(cuts, cuts[1:])]
        part_of = np.searchsorted(ends, starts[:-1], side="right") - 1
        real = ~np.isin(starts[:-1], ends)
        tokens = np.zeros(len(words), np.int64)
        tokens[real] = self._count_words(list(itertools.compress(words, real)))
        return np.bincount(owner[part_of], tokens, len(texts)).astype(np.int64) + [len(p) - 1 for p in parts]


def count_tokens(docs: DataFrame, path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in ``count_col``.

    ``path`` is the vocabulary file, which every executor must have.  A null or
    empty text has none.  A column of this name is replaced.
    """
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(path)
        for texts in batches:
            slice_of = texts.str.len().cumsum() // SLICE
            yield pd.concat([pd.Series(counter.count(part.tolist())) for _, part in texts.groupby(slice_of)] or [texts.astype("int64")])

    return docs.withColumn(count_col, run(text_of(text_col)))
