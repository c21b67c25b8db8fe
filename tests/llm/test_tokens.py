"""Token ids, decoded texts and token counts against the tokenizers library."""

import random

import pytest

from orderflow.llm.bpe import ByteBPE, tokenized
from orderflow.llm.token_counts import TokenCounter, count_tokens

tokenizers = pytest.importorskip("tokenizers")


def made_up_texts():
    """Random characters with many blanks, quotes and special strings, made up for the test."""
    draw = random.Random(3)
    marks = [*"   '\n\t.,srevldmt019é日😀", "<|endoftext|>", " ", "'ll", "'re"]
    return ["".join(draw.choices(marks, k=draw.randrange(40))) for _ in range(1500)] + ["ab" * 4000, " " * 700 + "x", "'r", "'v 'l"]


def test_ids_texts_and_counts_match_the_library(vocabulary):
    library, own, counter = tokenizers.Tokenizer.from_file(vocabulary), ByteBPE(vocabulary), TokenCounter(vocabulary)
    texts = made_up_texts()
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids = own.encode_all(texts)
    assert ids == expected
    assert [own.decode(i) for i in ids] == [library.decode(i, skip_special_tokens=False) for i in expected]
    assert counter.count(texts).tolist() == [len(i) for i in expected]


def test_whole_tables(odd_docs, no_docs, vocabulary):
    rows = tokenized(count_tokens(odd_docs, vocabulary), vocabulary).collect()
    assert all(r["decoded"] == (r["text"] or "") and r["n_tokens"] == len(r["token_ids"]) for r in rows)
    assert tokenized(count_tokens(no_docs, vocabulary), vocabulary).count() == 0
