"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that takes it from its present share of
the text to its target share.  Every document then draws its own number of
copies from a Poisson distribution with that mean: a number derived from the
document's id is looked up in the distribution's cumulative probabilities.  The
draw needs no state, so the mixture is the same on every run and cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.common import small_side, stored, text_of, unused_name

SEED = 20_240_613
TEMPERATURE = 0.7
MOST_RATE = 64  # of one draw; for a larger rate, several draws are added up


def poisson_table(rate: Column) -> Column:
    """Cumulative probabilities P(X <= 0), P(X <= 1), … of a Poisson variable, until the rest is below 1e-15.

    Probabilities are added up from their logarithms, so that they don't underflow."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    zero = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("up_to"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        return F.struct(log_p.alias("log_p"),
                        F.concat(state["up_to"], F.array(F.element_at(state["up_to"], -1) + F.exp(log_p))).alias("up_to"))

    return F.aggregate(F.sequence(F.lit(1), last), zero, add, lambda state: state["up_to"])


def poisson_draw(up_to: Column, draws: Column, row: Column) -> Column:
    """The sum of ``draws`` Poisson numbers, looked up in the table ``up_to`` by the hash ``row``.

    A sum of Poisson numbers is one with the sum of their rates, so any rate needs a short table only."""
    def one(hashed: Column) -> Column:
        uniform = F.shiftrightunsigned(hashed, 11) * F.lit(2.0 ** -53)
        return F.size(F.filter(up_to, lambda p: p <= uniform))

    more = F.aggregate(F.sequence(F.lit(2), draws), F.lit(0), lambda total, i: total + one(F.xxhash64(row, i)))
    return one(row) + F.when(draws > 1, more).otherwise(0)


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE,
                 source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source: its ``characters``, ``target`` share and mean repetition ``rate``.

    ``weights`` gives target weights by source name; sources that it leaves out
    get no copies.  Without it, a source's weight is its size to the power
    ``temperature``, which lifts small sources.  Documents without a source are
    a source of their own.  Rates keep the total size of the text.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum((F.char_length(text_of(text_col)) + 1).cast("double")).alias("characters"))
    if weights is None:
        weight = F.pow("characters", F.lit(temperature))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(given[F.col("source")] if weights else given, F.lit(0.0)).cast("double")
    sizes = stored(sizes.withColumn("weight", weight))
    total = sizes.agg(F.sum("weight").alias("weight"), F.sum("characters").alias("characters")).first()
    share = F.col("weight") / F.lit(total["weight"] or 1.0)
    return sizes.select("source", "characters", share.alias("target"),
                        (share * F.lit(total["characters"] or 0.0) / F.col("characters")).alias("rate"))


def mix(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = TEMPERATURE, seed: int = SEED,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", copy_col: str | None = None) -> DataFrame:
    """``docs`` with each row repeated by its Poisson draw, in one global pseudo-random order.

    Keeps the columns of ``docs``; ``copy_col`` adds the number of the copy, from
    1.  Rows of equal id and text draw the same number.  A null id draws by the
    text alone.  An empty table gives an empty result.
    """
    names = {n: unused_name(docs, n) for n in ("rate_of", "draws", "up_to", "copy", "order")}
    draws = F.ceil(F.col("rate") / MOST_RATE).cast("int")
    rates = small_side(source_rates(docs, weights, temperature, source_col, text_col).where("rate > 0").select(
        F.col("source").alias(names["rate_of"]), draws.alias(names["draws"]), poisson_table(F.col("rate") / draws).alias(names["up_to"])))
    row = F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), text_of(text_col)))
    copies = docs.join(rates, F.col(source_col).eqNullSafe(F.col(names["rate_of"])))
    copies = copies.withColumn(names["copy"], poisson_draw(F.col(names["up_to"]), F.col(names["draws"]), row)).where(F.col(names["copy"]) > 0)
    copies = copies.withColumn(names["copy"], F.explode(F.sequence(F.lit(1), names["copy"])))
    order = F.xxhash64(F.lit(seed + 1), row, names["copy"])
    shuffled = copies.withColumn(names["order"], order).repartition(names["order"]).sortWithinPartitions(names["order"])
    extra = [F.col(names["copy"]).alias(copy_col)] if copy_col else []
    return shuffled.select(*docs.columns, *extra)
