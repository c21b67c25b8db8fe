"""From raw documents to token ids: filter, de-duplicate, mix and encode a training corpus.

Each stage is a function of (session, documents, data folder).  The result of a stage
is written and read again before the next one starts, so a stage never repeats the
work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.bpe import tokenized
from orderflow.llm.common import stored, table, tokenizer_path
from orderflow.llm.exact_dedup import drop_exact_copies
from orderflow.llm.language_id import UNKNOWN, identify, language_prototypes
from orderflow.llm.mixing import mix
from orderflow.llm.near_dedup import drop_near_copies
from orderflow.llm.queries import VOCABULARY


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; those without a letter go.

    The labelled ones among them teach.  Without any, no language can be told and all stay."""
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs
    found = identify(docs, prototypes, lang_col="identified_lang", score_col="identified_score")
    return found.where(F.col("identified_lang") != UNKNOWN).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the longest one."""
    return drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (80 % of their five-word shingles)."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in one global random order."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids and the text decoded from these."""
    return tokenized(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
