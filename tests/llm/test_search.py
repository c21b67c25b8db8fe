"""Ranked search against scores worked out one by one."""

import math
import random
import re
from collections import Counter

from orderflow.llm.search import search

DDL = "doc_id long, text string"


def plain_words(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def every_score(docs, items, top=50):
    """All documents of each item, scored one by one."""
    counts = {i: c for i, text in docs if (c := Counter(plain_words(text)))}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(word for c in counts.values() for word in c)
    out = {}
    for item, text in items:
        scores = []
        for doc_id, c in counts.items():
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in set(plain_words(text)) if w in c)
            scores += [(-score, doc_id)] if score else []
        out |= {(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return out


def as_dict(found):
    return {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()}


def test_best_documents_of_every_benchmark_item(spark, corpus):
    docs, items = (spark.read.parquet(f"{corpus}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = every_score([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()])
    assert as_dict(search(docs, items)) == expected


def test_long_items_ties_and_several_passes(spark):
    # Made-up words, few enough that many documents tie, and items of more than 64 words.
    draw = random.Random(1)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(150)], k=draw.randrange(60))) for _ in range(400)]
    docs = [(900 - i, t) for i, t in enumerate(texts + texts[:100])]
    items = [(i, " ".join(f"W{draw.randrange(150)}" for _ in range(n))) for i, n in enumerate([1, 2, 5, 80, 200])]
    found = search(spark.createDataFrame(docs, DDL).repartition(5), spark.createDataFrame(items, "item_id int, text string"), 20, block_words=90)
    assert as_dict(found) == every_score(docs, items, 20)


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("a", "ONE é"), ("a", "two"), (None, "日本語"), ("b", "?!"), ("c", None), ("d", "nowhere")], "item_id string, text string")
    found = as_dict(search(odd_docs, items))
    places = {key: doc for key, (doc, _) in found.items()}
    assert places == {("a", 1): 3, ("a", 2): 4, ("a", 3): 8, ("a", 4): 10, ("a", 5): 10, ("a", 6): 11, (None, 1): 8}
    assert search(no_docs, items).count() == search(odd_docs, items.limit(0)).count() == 0
