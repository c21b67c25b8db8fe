"""Held-out accuracy of language, toxicity and quality scores, and odd rows."""

from pyspark.sql import functions as F

from orderflow.llm.language_id import Profiler, identify, language_prototypes
from orderflow.llm import quality
from orderflow.llm.queries import document_languages, document_quality, document_toxicity
from orderflow.llm.toxicity import score_toxicity, train


def test_languages_of_held_out_documents(spark, corpus):
    truth = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, corpus).where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_a_profile_does_not_depend_on_the_neighbours():
    texts = ["a", "a", "hello world", "", " b", "12", "hello world", "é!", "a"]
    profiler = Profiler()
    together = profiler.profiles(texts)
    assert all((profiler.profiles([t])[0] == row).all() for t, row in zip(texts, together))
    assert [bool(row.any()) for row in together] == [any(map(str.isalpha, t)) for t in texts]


def test_languages_of_odd_rows(odd_docs, no_docs):
    for prototypes in (language_prototypes(odd_docs), {}):
        rows = {r["doc_id"]: r for r in identify(odd_docs, prototypes).collect()}
        assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (0, 1, 2, 12))
        assert rows[10]["lang_pred"] == ("en" if prototypes else "und")
    assert language_prototypes(no_docs) == {} and identify(no_docs, {}).count() == 0


def caught_and_flagged(judged, labels, label):
    """Of the held-out documents, the shares of those labelled 1 and of those labelled 0 that were predicted as 1."""
    rows = judged.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("share")).collect()
    share = {r[label]: r["share"] for r in rows}
    return share[1], share[0]


def test_toxicity_of_held_out_documents(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    caught, flagged = caught_and_flagged(document_toxicity(spark, corpus), labels, "toxic")
    assert caught >= 0.6 and flagged <= 0.02


def test_quality_of_held_out_documents(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    kept_good, kept_bad = caught_and_flagged(document_quality(spark, corpus), labels, "quality")
    assert kept_good >= 0.97 and kept_bad <= 0.1


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    # Made-up texts: good ones are sentences, bad ones are littered with signs.
    texts = [f"A calm day {i} and the sun is out." for i in range(60)] + [f"A ### calm ### day {i} ###" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(90)] + [(None, 1), (3, None), (4, 7)], "doc_id long, quality int")
    weights = quality.train(docs.union(docs.limit(5)), labels)
    scores = {r["text"]: r["score"] for r in quality.score_quality(docs, weights).collect()}
    assert all((scores[t] >= 0.5) == (i < 60) for i, t in enumerate(texts))
    odd = {r["doc_id"]: r["score"] for r in quality.score_quality(odd_docs, weights).collect()}
    assert odd[0] == odd[1] and all(0 <= s <= 1 for s in odd.values()) and quality.score_quality(no_docs, weights).count() == 0
    for unlabelled in (quality.train(docs, labels.limit(0)), quality.train(no_docs, labels)):
        assert {r["score"] for r in quality.score_quality(odd_docs, unlabelled).collect()} == {0.5}


def test_the_offending_sentence_is_found(spark, odd_docs, no_docs):
    # Made-up texts: the word "vile" stands for an insult.
    clean = [f"A calm day {i}. The sun is out. We walk." for i in range(40)]
    toxic = [f"A calm day {i}. You are vile {i}. We walk." for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(clean + toxic)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 40)) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train(docs.union(docs.limit(5)), labels)
    score, sentence = model.score("We walk. The sun is out. They are vile! A calm day.")
    assert score > 0.5 and sentence == "They are vile"
    assert model.score("We walk. The sun is out.")[0] < 0.5
    assert {r["score"] for r in score_toxicity(odd_docs, model).collect()} == {0.0}
    assert score_toxicity(no_docs, model).count() == 0
    for few in (labels.limit(0), labels.where("toxic = 0")):
        assert train(docs, few).score("vile") == (0.0, None)
    assert train(no_docs, labels).score("vile") == (0.0, None)
