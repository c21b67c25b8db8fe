"""Shards, mixtures, fingerprints and archives: their laws on small tables."""

import gzip
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderflow.llm.fingerprints import fingerprints, likeness
from orderflow.llm.mixing import mix, poisson_draw, poisson_table, source_rates
from orderflow.llm.sharding import assign_shards, plan_moves, read_slot_map, rebalance, with_slots
from orderflow.llm.warc import read_archives, write_archives


def test_shards_are_even_and_places_gapless(spark, corpus, odd_docs, no_docs, tmp_path):
    rows = assign_shards(spark.read.parquet(f"{corpus}/documents.parquet"), f"{tmp_path}/a", 8).collect()
    load, places = Counter(), defaultdict(list)
    for r in rows:
        load[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert max(load.values()) < 1.02 * min(load.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert assign_shards(odd_docs, f"{tmp_path}/b").count() == odd_docs.count()
    assert assign_shards(no_docs, f"{tmp_path}/c").count() == 0


def test_rebalancing_moves_few_slots_and_keeps_old_versions(spark, corpus, tmp_path):
    docs, path = spark.read.parquet(f"{corpus}/documents.parquet"), f"{tmp_path}/map"
    assign_shards(docs, path, 8)
    assert rebalance(with_slots(docs), path, 9) == 2
    old, new = ({r["virtual_slot"]: r["shard"] for r in read_slot_map(spark, path, v).collect()} for v in (1, 2))
    moved = sum(old[s] != new[s] for s in old)
    assert 0 < moved < len(old) / 4 and set(new.values()) == set(range(9))
    # The next table goes by the new map, slots that were empty included, and no version is written again.
    again = assign_shards(docs.withColumn("doc_id", F.col("doc_id") + 10_000), path, 9)
    assert again.count() == docs.count() and {(r["map_version"], new[r["virtual_slot"]] == r["shard"]) for r in again.collect()} == {(2, True)}
    assert len(new) == 4096 and read_slot_map(spark, path, 1).count() == 4096
    assert plan_moves({}, 4) == {} and plan_moves({5: 1}, 1) == {5: 0}


def test_mixture_follows_the_weights(spark, no_docs, odd_docs):
    docs = spark.range(20_000).selectExpr("id doc_id", "'same length' text", "if(id % 10 = 0, 'small', 'large') source")
    counts = Counter(r["source"] for r in mix(docs, {"small": 1, "large": 1}).select("source").collect())
    assert all(abs(n - 10_000) < 600 for n in counts.values())
    copies = Counter(r["doc_id"] for r in mix(docs, {"small": 1, "large": 1}).where("source = 'small'").collect())
    rate = 5.0  # 10,000 rows from 2,000
    drawn = Counter(copies.get(i, 0) for i in range(0, 20_000, 10))
    assert all(abs(drawn[k] / 2000 - math.exp(-rate) * rate**k / math.factorial(k)) < 0.04 for k in range(12))
    assert set(mix(docs, {"small": 1}).select("source").distinct().collect()) == {("small",)}
    assert mix(odd_docs, temperature=1.0).columns == odd_docs.columns
    assert mix(no_docs).count() == source_rates(no_docs).count() == 0


def test_a_tiny_source_can_be_repeated_any_number_of_times(spark):
    docs = spark.range(4_000).selectExpr("id doc_id", "'same length' text", "if(id < 2, 'tiny', 'large') source")
    copies = Counter(r["doc_id"] for r in mix(docs, {"tiny": 49, "large": 1}).where("source = 'tiny'").collect())
    # The rate is 1,960, so the counts lie within five standard deviations of it.
    assert len(copies) == 2 and all(abs(n - 1960) < 5 * 1960 ** 0.5 for n in copies.values())
    rate = F.lit(200.0)
    drawn = [r[0] for r in spark.range(20_000).select(poisson_draw(poisson_table(rate / 4), F.lit(4), F.xxhash64("id"))).collect()]
    mean = sum(drawn) / len(drawn)
    assert abs(mean - 200) < 0.5 and abs(sum((d - mean) ** 2 for d in drawn) / len(drawn) - 200) < 10


def test_likeness_is_the_weighted_jaccard_similarity(spark, odd_docs):
    # Words a0..a59 occur twice in one text and once in the other; b0..b39 only in one.
    one = " ".join(f"a{i} a{i}" for i in range(60))
    two = " ".join([f"a{i}" for i in range(60)] + [f"b{i}" for i in range(40)])
    texts = spark.createDataFrame([(1, one), (2, two), (3, two)], "id long, text string")
    found = {r["id"]: r["fingerprint"] for r in fingerprints(texts, ["id"], samples=1024).collect()}
    assert found[2] == found[3]
    close = spark.createDataFrame([(found[1], found[2])], "a string, b string").select(likeness(F.col("a"), F.col("b"), 1024)).first()[0]
    assert abs(close - 60 / 160) < 0.06
    some = {r["doc_id"]: r["fingerprint"] for r in fingerprints(odd_docs.distinct(), ["doc_id"]).collect()}
    assert not {0, 1, 2} & some.keys() and some[3] == some[4] and some[10] == some[11]


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>" * 20, "<p>é</p>" * 20, "short", "short", None, "", "WARC/1.1\r\n\r\n" * 20, "a\r\n\r\nb" * 40]
    pages = spark.createDataFrame([(i, f"http://example.org/{i} \r\nX: y" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = f"file://{tmp_path}/archive"
    write_archives(pages, path)
    rows = {int(r["record_id"][10:-1]): r for r in read_archives(spark, path).collect()}
    assert {i: r["payload"].decode() for i, r in rows.items() if i != 1} == {i: h or "" for i, h in enumerate(html) if i != 1}
    assert rows[1]["record_type"] == "revisit" and rows[1]["refers_to"] == "<urn:page:0>" and rows[1]["payload"] == b""
    heads = read_archives(spark, path, payload=False).where("record_type = 'revisit' and target_uri like 'http://%'")
    assert [r["payload"] for r in heads.collect()] == [None]
    assert all(gzip.decompress(f.read_bytes()).endswith(b"\r\n\r\n") for f in tmp_path.glob("archive/part-*"))
    write_archives(pages.limit(0), f"{path}-none")
    assert read_archives(spark, f"{path}-none").count() == 0
