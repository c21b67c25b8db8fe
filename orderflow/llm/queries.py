"""Ready-to-run text jobs: each takes a session and a folder that holds one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.bpe import tokenized
from orderflow.llm.common import table, text_of, tokenizer_path
from orderflow.llm.exact_dedup import exact_groups
from orderflow.llm.language_id import fold, identify, language_prototypes
from orderflow.llm.mixing import mix
from orderflow.llm.near_dedup import near_groups
from orderflow.llm.quality import score_quality
from orderflow.llm.quality import train as train_quality
from orderflow.llm.search import search
from orderflow.llm.sharding import assign_shards
from orderflow.llm.token_counts import count_tokens
from orderflow.llm.toxicity import score_toxicity, train
from orderflow.llm.warc import read_archives, write_archives
from orderflow.session import fresh_dir

VOCABULARY = "byte_bpe_50k.json"
CONTEXT = 1024  # tokens that a training example holds


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which one of them stays?"""
    return exact_groups(table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of 16 shards of near-equal bytes does every document go to, and at which place?"""
    placed = assign_shards(table(spark, data_dir, "documents"), fresh_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, repeated so that small sources gain weight, in one global random order."""
    return mix(table(spark, data_dir, "documents"), copy_col="copy")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies (85 % of their five-word shingles), and which one of a group stays?"""
    return near_groups(table(spark, data_dir, "documents"), percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which language is every document in?  Two thirds of the documents teach, one third is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    prototypes = language_prototypes(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is every document toxic, and which sentence is the worst?  A fifth of the labels is held out."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), fold("doc_id", 5) == 0
    model = train(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is every document of good quality?  A third of the labels is held out."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    weights = train_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, weights).select("doc_id", held_out.alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 50 documents match each benchmark item best?"""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens has every document, and is it too long for one training example?"""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path(VOCABULARY)).select(
        "doc_id", F.octet_length(text_of("text")).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = tokenized(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path(VOCABULARY))
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and read the archives back: what does each record hold or refer to?"""
    path = fresh_dir(spark, "archive")
    write_archives(table(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")
    full = read_archives(spark, path).where("record_type = 'response'").select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to"))
    again = read_archives(spark, path, payload=False).where("record_type = 'revisit'").select(
        page("record_id").alias("page_id"), F.col("payload_bytes").cast("long"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
    return full.unionByName(again)
