"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the corpus over its
present share.  A document's number of copies is drawn from the Poisson
distribution with that mean, by inverting the distribution at a uniform number
hashed from the document and a seed, so a rerun draws the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A table of source rates up to this many rows is sent to every task.
BROADCAST_SOURCES = 100_000
#: Larger rates are drawn as a sum of equal parts of at most this mean.
PART_MEAN = 50.0


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                 total: float | None = None) -> DataFrame:
    """``(source, rate)``: mean copies of a document of each source.

    ``weights`` are relative target shares; sources that it leaves out get
    none.  Without weights all sources get equal shares.  ``total`` is the
    expected size of the mixture, by default that of ``docs``.  NULL is a
    source like any other.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    size = counts.agg(F.sum("n").alias("docs"), F.count(F.lit(1)).alias("sources")).first()
    wanted = float(size["docs"] or 0) if total is None else float(total)
    if weights is None:
        share: Column = F.lit(1.0 / max(size["sources"], 1))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("source").eqNullSafe(F.lit(name)), weight / sum(weights.values())).otherwise(share)
    return counts.select("source", (share * wanted / F.col("n")).alias("rate"))


def _poisson_steps(mean: Column) -> Column:
    """Chances of at most 0, 1, 2... copies, far enough for the rest to be below double precision."""
    none = F.exp(-mean)
    start = F.struct(none.alias("term"), F.array(none).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        last = F.element_at(state["steps"], -1)
        return F.struct(term.alias("term"), F.concat(state["steps"], F.array(last + term)).alias("steps"))

    longest = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), longest), start, add, lambda state: state["steps"])


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated by its drawn count, in an order shuffled over all tasks.

    ``rates`` comes from ``source_rates``; rows of other sources get no copy.
    Adds ``copy``, from 0, replacing a column of that name.  The draw hashes
    ``doc_id``, so rows with equal ids and sources draw equal counts.
    """
    parts = F.greatest(F.ceil(F.col("rate") / PART_MEAN), F.lit(1)).cast("int")
    draws = rates.select(F.col("source").alias("_source"), parts.alias("_parts"),
                         _poisson_steps(F.col("rate") / parts).alias("_steps"))
    if draws.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        draws = F.broadcast(draws)
    others = [c for c in docs.columns if c.lower() != "copy"]
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("_steps", lambda step: step <= _uniform(seed, F.col("doc_id"), part))))
    copies = (docs.select(*others).join(draws, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_n", drawn).where(F.col("_n") > 0)
              .select(*others, F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")


def equal_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with every source repeated or thinned to the same expected share."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return replicate(docs, source_rates(docs))
