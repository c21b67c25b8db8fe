"""Document fingerprints by consistent weighted sampling.

A text is a set of words, each weighted by how often it occurs.  For every sample
each word draws two gamma-distributed numbers and a uniform one from its hash, so
equal words draw equal numbers in all texts.  From these and the word's weight
follows a value; the word with the smallest value, together with its quantised
weight, is the sample.  Two texts agree in a sample with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights of all words
over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.common import stored

SAMPLES = 32
HEX_DIGITS = 8  # of one sample
QUANTILES = 2 ** 14
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _gamma_quantiles(spark: SparkSession) -> DataFrame:
    """One row ``r`` with the quantiles of the gamma distribution of shape 2, found by bisection.

    Looking a draw up here costs much less than taking logarithms for every word and sample."""
    probability = (F.col("id") + 0.5) / QUANTILES

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        below = 1 - (1 + middle) * F.exp(-middle) < F.col("p")
        return F.struct(F.when(below, middle).otherwise(range_["low"]).alias("low"),
                        F.when(below, range_["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(40.0).alias("high"))
    found = spark.range(QUANTILES).select(probability.alias("p")).select(
        F.aggregate(F.sequence(F.lit(1), F.lit(50)), start, halve, lambda r: r["low"]).alias("r"))
    return found.agg(F.array_sort(F.collect_list("r")).alias("r"))


def _sample(quantiles: DataFrame, word: Column, log_weight: Column, number: Column) -> Column:
    """The word's value for one sample in the upper bits, its identity with the quantised weight in the lower 32."""
    bits = F.xxhash64(word, number)
    r = F.get(quantiles.select("r").scalar(), bits.bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
    log_c = F.get(quantiles.select(F.transform("r", lambda x: F.log(x))).scalar(),
                  F.shiftrightunsigned(bits, 14).bitwiseAND(F.lit(QUANTILES - 1)).cast("int"))
    beta = F.shiftrightunsigned(bits, 28) * F.lit(2.0 ** -36)
    step = F.floor(log_weight / r + beta)
    log_value = log_c - r * (step - beta) - r
    identity = (word.bitwiseAND(F.lit(0x7FFFFFFF)) + step * F.lit(0x9E3779)).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(((log_value + 80) * 2 ** 23).cast("long"), 32).bitwiseOR(identity)


def fingerprints(texts: DataFrame, key: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``key`` and ``fingerprint`` (eight hex digits a sample) of every row of ``texts`` that has a word.

    ``key`` must identify a row; rows with equal keys are taken together.  Null,
    empty and blank texts give no row: they have nothing to sample.  Words are
    separated by ASCII white space.  If ``texts`` is already partitioned by a key
    column, nothing more is shuffled.
    """
    words = texts.select(*key, F.explode(F.split(text_col, WORD_BREAK)).alias("word")).where("word <> ''")
    weighted = words.groupBy(*key, F.xxhash64("word").alias("word")).agg(F.log(F.count("*").cast("double")).alias("log_weight"))
    quantiles = stored(_gamma_quantiles(texts.sparkSession))
    drawn = weighted.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(samples - 1)))).groupBy(*key, "number").agg(
        F.min(_sample(quantiles, F.col("word"), F.col("log_weight"), F.col("number"))).alias("sample"))
    digits = F.lpad(F.lower(F.hex(F.col("sample").bitwiseAND(F.lit(0xFFFFFFFF)))), HEX_DIGITS, "0")
    in_order = F.array_sort(F.collect_list(F.struct("number", digits.alias("digits"))))["digits"]
    return drawn.groupBy(*key).agg(F.array_join(in_order, "").alias("fingerprint"))


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints; a missing or empty one equals only another such."""
    part = lambda text, i: F.substring(text, i * HEX_DIGITS + 1, F.lit(HEX_DIGITS))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: part(a, i) == part(b, i)))
    none_a, none_b = F.coalesce(a, F.lit("")) == "", F.coalesce(b, F.lit("")) == ""
    return F.when(none_a | none_b, (none_a & none_b).cast("double")).otherwise(equal / F.lit(float(samples)))
