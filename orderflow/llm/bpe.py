"""Byte-level BPE: encode texts to token ids and decode them again.

A word is held as one contiguous array of its parts next to an array with the rank
of each adjacent pair.  Encoding scans for the smallest rank, joins that pair by
deleting the boundary inside it and refreshes the two neighbouring ranks, until no
pair can be joined.  The arrays of many words are rows of one matrix, so a step
joins a pair in all of them at once.  Each word is encoded once and remembered.
Runs too long for repeated scans take their merges from a heap, with the same result.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import json
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import text_of



def word_pattern(letter: str, number: str, space: str) -> str:
    """How texts are split before merging, from the members of three character classes.

    English contractions, then runs of letters, of digits and of other marks, each with the blank before it, then white space."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


WORDS = regex.compile(word_pattern(r"\p{L}", r"\p{N}", r"\s"))
# The same for texts of Latin-1 characters only, for which the simpler engine is faster.
LATIN_WORDS = re.compile(word_pattern("A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"))
NEVER = np.iinfo(np.int32).max
NO_PART = 0xFFFF
LONG = 64  # bytes from which a heap finds the next merge
ROWS = 1 << 14  # words that are merged together
TEXTS = 1000  # that are encoded together
REMEMBERED = 300_000  # words; then the memory is emptied


def split_words(text: str) -> list[str]:
    """The pieces of ``text`` within which bytes may be merged; together they are the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class ByteBPE:
    """The vocabulary of a tokenizer file with a byte-level BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        back = {letter: byte for byte, letter in byte_letters().items()}
        as_bytes = lambda token: bytes(back[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        joined = [(as_bytes(a), as_bytes(b)) for a, b in pairs]
        self.merged = {a + b: rank for rank, (a, b) in enumerate(joined)}
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.made = np.array([self.ids[a + b] for a, b in joined])
        keys = np.array([self.ids[a] << 16 | self.ids[b] for a, b in joined] + [2 ** 32 - 1], np.uint32)
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], np.append(np.arange(len(joined)), NEVER)[order]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.tokens = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.special_mark = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known: dict[str | int, list[int]] = {i: [i] for i in self.special.values()}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of token ids, NEVER if there is none."""
        pair = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], NEVER)

    def _merge_rows(self, words: Sequence[bytes]) -> np.ndarray:
        """A row of token ids for each of ``words``, none of which is long, filled up with NO_PART."""
        width = max(map(len, words)) + 1
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        length = np.array([len(w) for w in words])
        parts = np.where(np.arange(width) < length[:, None], self.byte_ids[raw], NO_PART)
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        done, rows = parts.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            more = least != NEVER
            done[rows[~more], :parts.shape[1]] = parts[~more]
            rows, parts, ranks, at, least = rows[more], parts[more], ranks[more], at[more], least[more]
            each, column = np.arange(len(rows)), np.arange(width)
            # Join the pair: what follows it moves up by one place.
            behind = np.minimum(column + (column > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, behind, axis=1)
            parts[:, -1] = NO_PART
            parts[each, at] = self.made[least]
            ranks = np.take_along_axis(ranks, np.minimum(behind[:, :-1], width - 2), axis=1)
            ranks[:, -1] = NEVER
            ranks[each, at] = self._rank(parts[each, at], parts[each, at + 1])
            left = at > 0
            ranks[each[left], at[left] - 1] = self._rank(parts[each[left], at[left] - 1], parts[each[left], at[left]])
        return done

    def _in_rows(self, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray | list[list[int]]]]:
        """``words`` in groups of near-equal length, each with the token ids of its words."""
        new = sorted(((word, word.encode()) for word in words), key=lambda pair: len(pair[1]))
        short = bisect.bisect_left(new, LONG, key=lambda pair: len(pair[1]))
        for start in range(0, short, ROWS):
            names, raw = zip(*new[start:min(start + ROWS, short)])
            yield names, self._merge_rows(raw)
        for word, raw in new[short:]:
            yield [word], [self._merge_long(raw)]

    def word_counts(self, words: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Each word with its number of tokens."""
        for names, rows in self._in_rows(words):
            yield from zip(names, (rows != NO_PART).sum(axis=1).tolist() if isinstance(rows, np.ndarray) else map(len, rows))

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges, with the pairs in a heap and each part linked to the next."""
        n = len(word)
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by a part's start; 0 once it is merged away
        rank = lambda a: self.merged.get(word[a:end[end[a]]], NEVER) if end[a] < n else NEVER
        heap = [(r, a, end[a + 1]) for a in range(n - 1) if (r := rank(a)) != NEVER]
        heapq.heapify(heap)
        while heap:
            least, a, stop = heapq.heappop(heap)
            middle = end[a]
            if not middle or middle >= n or end[middle] != stop or rank(a) != least:
                continue  # one of the two parts has changed meanwhile
            end[a], end[middle] = stop, 0
            if stop < n:
                before[stop] = a
            for start in (before[a], a):
                if start >= 0 and (r := rank(start)) != NEVER:
                    heapq.heappush(heap, (r, start, end[end[start]]))
        parts, a = [], 0
        while a < n:
            parts.append(self.ids[word[a:end[a]]])
            a = end[a]
        return parts

    def learn(self, words: Iterable[str]) -> None:
        """Encode those of ``words`` that aren't remembered yet."""
        words = set(words)
        if len(self.known) + len(words) > REMEMBERED:
            self.known = {i: [i] for i in self.special.values()}
        for names, rows in self._in_rows(words - self.known.keys()):
            if isinstance(rows, np.ndarray):
                rows = [row[:n] for row, n in zip(rows.tolist(), (rows != NO_PART).sum(axis=1).tolist())]
            self.known.update(zip(names, rows))

    def pieces(self, text: str) -> Iterator[str | int]:
        """The words of ``text`` and, where the vocabulary's special strings stand in it, their ids."""
        if not any(mark in text for mark in self.special):
            return iter(split_words(text))
        parts = self.special_mark.split(text)  # every other one is a special string
        return itertools.chain.from_iterable([self.special[p]] if i % 2 else split_words(p) for i, p in enumerate(parts))

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        split = [list(self.pieces(text)) for text in texts]
        self.learn(itertools.chain.from_iterable(split))
        return [list(itertools.chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode(errors="replace")


def tokenized(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "token_ids",
              decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each whole text and the text decoded from them.

    ``path`` is the vocabulary file, which every executor must have.  A null or
    empty text has no ids.  Columns of ``docs`` with these names are replaced.
    """
    @F.pandas_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = ByteBPE(path)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                ids = model.encode_all(batch.iloc[start:start + TEXTS].tolist())
                yield pd.DataFrame({"ids": ids, "decoded": [model.decode(x) for x in ids]})

    found = docs.withColumn(ids_col, run(text_of(text_col)))
    return found.withColumns({decoded_col: F.col(ids_col)["decoded"], ids_col: F.col(ids_col)["ids"]})
