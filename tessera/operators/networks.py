"""Measures of networks given as edge DataFrames: shortest paths, triangles and cores.

Like the searches in :mod:`tessera.operators.graph`, they run in rounds of joins
and aggregates whose results are written as tables; the driver only receives counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import Materializer


def shortest_paths(edges: DataFrame, origin, max_rounds: int | None = None) -> DataFrame:
    """Shortest way from ``origin`` to every node it reaches: ``(node, total, path)``.

    ``edges`` has ``src``, ``dst`` and a ``length`` of 0 or more.  Every
    round follows the edges of the nodes whose distance has just become smaller; a
    node's distance may improve several times.  A longer way never replaces
    a shorter or equal one, so no path visits a node twice.
    """
    tables = Materializer(edges.sparkSession, "shortest-paths")
    shortest = tables.save(edges.where("src != dst").groupBy("src", "dst").agg(F.min("length").cast("long").alias("length")))
    start = shortest.where(F.col("src") == F.lit(origin)).select(F.col("src").alias("node")).limit(1)
    rounds = Materializer(edges.sparkSession, "shortest-rounds")
    known = rounds.save(start.select("node", F.lit(0).cast("long").alias("total"), F.array("node").alias("path"), F.lit(True).alias("is_new")))
    done = 0
    while (max_rounds is None or done < max_rounds) and not known.where("is_new").isEmpty():
        done += 1
        ways = known.where("is_new").join(shortest, known["node"] == shortest["src"]).select(
            F.col("dst").alias("node"), (F.col("total") + F.col("length")).alias("total"), F.array_append("path", F.col("dst")).alias("path"))
        best = ways.groupBy("node").agg(F.min(F.struct("total", "path")).alias("way"))
        better = F.col("way").isNotNull() & (F.col("total").isNull() | (F.col("way.total") < F.col("total")))
        known = rounds.save(known.drop("is_new").join(best, "node", "full").select(
            "node", F.when(better, F.col("way.total")).otherwise(F.col("total")).alias("total"),
            F.when(better, F.col("way.path")).otherwise(F.col("path")).alias("path"), better.alias("is_new")))
        rounds.drop_before_last()
    return known.where(F.col("node") != F.lit(origin)).select("node", "total", "path")


def triangles(links: DataFrame) -> DataFrame:
    """Neighbours and triangles of every linked node: ``(node, n_neighbours, n_triangles)``.

    ``links`` has every undirected link once, as ``u < v``.  Each link is given to
    the end with fewer neighbours.  However well linked a hub is, no node then holds more
    links than the square root of twice their number, and each triangle is found once, from its least linked node.
    """
    tables = Materializer(links.sparkSession, "triangles")
    ends = F.explode(F.array(F.struct(F.col("u").alias("node")), F.struct(F.col("v").alias("node")))).alias("end")
    degrees = tables.save(links.select(ends).groupBy("end.node").agg(F.count(F.lit(1)).alias("n_neighbours")))
    degree = lambda end: degrees.select(F.col("node").alias(end), F.struct("n_neighbours", "node").alias(f"rank_{end}"))
    ranked = links.join(degree("u"), "u").join(degree("v"), "v")
    held = tables.save(ranked.select(F.least("rank_u", "rank_v").alias("low"), F.greatest("rank_u", "rank_v").alias("high")))
    wedges = held.alias("a").join(held.alias("b"), (F.col("a.low") == F.col("b.low")) & (F.col("a.high") < F.col("b.high"))) \
        .select(F.col("a.low").alias("corner"), F.col("a.high").alias("low"), F.col("b.high").alias("high"))
    corners = wedges.join(held, ["low", "high"]).select(F.explode(F.array("corner.node", "low.node", "high.node")).alias("node"))
    return degrees.join(corners.groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles")), "node", "left") \
        .select("node", "n_neighbours", F.coalesce("n_triangles", F.lit(0).cast("long")).alias("n_triangles"))


def core_numbers(links: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """The innermost core of every linked node: ``(node, core)``; ``links`` as in :func:`triangles`.

    A node cannot be in core ``c`` unless ``c`` of its neighbours may be.  Every
    node starts from its number of neighbours and is lowered to what this
    rule allows, until nothing changes.  Neighbours are counted by value before they meet,
    so a hub's are never gathered.
    """
    both = F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
    edges = Materializer(links.sparkSession, "core-links").save(links.select(both).select(F.col("e.u").alias("node"), F.col("e.v").alias("other")))
    rounds = Materializer(links.sparkSession, "cores")
    cores = rounds.save(edges.groupBy("node").agg(F.count(F.lit(1)).alias("core")))
    total = cores.agg(F.sum("core")).first()[0]
    highest_first = Window.partitionBy("node").orderBy(F.desc("value"))
    for _ in range(max_rounds):
        values = edges.join(cores.select(F.col("node").alias("other"), F.col("core").alias("value")), "other") \
            .groupBy("node", "value").agg(F.count(F.lit(1)).alias("n"))
        allowed = values.withColumn("at_least", F.sum("n").over(highest_first)).groupBy("node").agg(
            F.max(F.least("value", "at_least")).alias("allowed"))
        cores = rounds.save(cores.join(allowed, "node").select("node", F.least("core", "allowed").alias("core")))
        rounds.drop_before_last()
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if before == total:
            return cores
    raise RuntimeError("cores did not settle")
