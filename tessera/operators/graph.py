"""Graph operators over edge DataFrames: connected components and hop-limited reachability.

Both run as a short driver loop of DataFrame rounds.  Each round is a few
joins and aggregations; its result is written as a table under the session's
shared checkpoint folder and read back, so the lineage stays one round long
and a lost executor only recomputes the current round.  The driver only ever
receives counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import Materializer, require_checkpoint_dir


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (u, v) with u < v, self-loops and repeats removed."""
    return (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
            .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
            .distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    pairs = F.array(F.struct(F.col("u").alias("x"), F.col("v").alias("y")),
                    F.struct(F.col("v").alias("x"), F.col("u").alias("y")))
    return e.select(F.explode(pairs).alias("p")).select(F.col("p.x").alias("u"), F.col("p.y").alias("v"))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # every larger neighbour of u is re-attached to the smallest node around u
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    down = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    # u and all its smaller neighbours are attached to the smallest of them
    spokes = F.array(F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
                     F.struct(F.col("u").alias("a"), F.col("m").alias("b")))
    return down.join(low, "u").select(F.explode(spokes).alias("s")).select("s.a", "s.b")


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge joins a component's smallest node to one of its other nodes.

    That holds when no node is both a smaller and a larger end, and every
    larger end has exactly one edge; one aggregation answers both.
    """
    ends = e.select(F.col("u").alias("n"), F.lit(1).alias("low"), F.lit(0).alias("high")).unionByName(
        e.select(F.col("v").alias("n"), F.lit(0).alias("low"), F.lit(1).alias("high")))
    bad = ends.groupBy("n").agg(F.max("low").alias("low"), F.sum("high").alias("high")).where(
        ((F.col("low") == 1) & (F.col("high") > 0)) | (F.col("high") > 1))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, a: str = "a", b: str = "b",
                         max_rounds: int = 200) -> DataFrame:
    """Smallest node of each node's component: ``(node, component)`` for nodes on a non-loop edge.

    Uses the alternating large-star / small-star rounds of Kiveris et al.
    (2014), which converge in O(log^2 n) rounds and never materialise more
    edges than the input holds.  Node ids may be numbers or strings; "smallest"
    is the type's natural order.  Callers add isolated nodes themselves.
    """
    require_checkpoint_dir(edges.sparkSession)
    rounds = Materializer(edges.sparkSession, "components")
    e = rounds.save(_canonical(edges, a, b))
    for _ in range(max_rounds):
        # the large-star edges feed two branches of the small star: keep them for this round
        large = _large_star(e).persist(StorageLevel.MEMORY_AND_DISK)
        e = rounds.save(_canonical(_small_star(large), "a", "b"))
        large.unpersist()
        rounds.drop_before_last()
        if _is_star_forest(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    return e.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        e.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())


def reachable(edges: DataFrame, origin, src: str = "src", dst: str = "dst",
              max_hops: int | None = None) -> DataFrame:
    """Nodes reachable from ``origin`` along directed edges, with the fewest hops needed.

    Breadth-first search as repeated semi-join expansion: the frontier joins
    the distinct edge list, nodes already seen are removed with an anti join,
    and the new frontier and visited set are written out each hop (older hops
    are dropped).  The origin itself is never returned.
    """
    require_checkpoint_dir(edges.sparkSession)
    spark = edges.sparkSession
    routes = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()) \
        .select(F.col(src).alias("node"), F.col(dst).alias("next")).distinct()
    edge_list = Materializer(spark, "reachable-edges").save(routes)
    seen = spark.createDataFrame([(origin, 0)], "node string, hops int") \
        if isinstance(origin, str) else spark.createDataFrame([(origin, 0)], "node long, hops int")
    frontier = seen.select("node")
    hops = 0
    tables = Materializer(spark, "reachable")
    while max_hops is None or hops < max_hops:
        hops += 1
        step = tables.save(frontier.join(edge_list, "node")
                           .select(F.col("next").alias("node")).distinct()
                           .join(seen.select("node"), "node", "left_anti"))
        if step.limit(1).count() == 0:
            break
        seen = tables.save(seen.unionByName(step.select("node", F.lit(hops).alias("hops"))))
        frontier = step
        tables.drop_before_last(keep=2)
    return seen.where(F.col("hops") > 0)


def visit_shares(edges: DataFrame, src: str = "src", dst: str = "dst", follow: float = 0.85,
                 tolerance: float = 1e-4, max_rounds: int = 500) -> DataFrame:
    """Long-run share of a random traveller's stops at each node: ``(node, share)``.

    With probability ``follow`` the traveller takes an edge drawn evenly from
    the rows leaving the node, else moves to any node at random, as always from
    a node without edges.  Every share is within ``tolerance`` of its value: the
    rounds stop once the change, added up over all nodes and all rounds to come,
    is below that part of the smallest possible share.
    """
    spark = edges.sparkSession
    counted = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).groupBy(
        F.col(src).alias("node"), F.col(dst).alias("next")).agg(F.count(F.lit(1)).alias("n"))
    tables = Materializer(spark, "visit-edges")
    pairs = tables.save(counted)
    leaving = pairs.groupBy("node").agg(F.sum("n").alias("total"))
    steps = tables.save(pairs.join(leaving, "node").select("node", "next", (F.col("n") / F.col("total")).alias("part")))
    nodes = tables.save(pairs.select("node").unionByName(pairs.select(F.col("next").alias("node"))).distinct())
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.withColumn("share", F.lit(0.0))

    enough = tolerance * (1 - follow) / n_nodes * (1 - follow) / follow if follow else float("inf")
    rounds = Materializer(spark, "visit-shares")
    shares = nodes.withColumn("share", F.lit(1.0 / n_nodes))
    for _ in range(max_rounds):
        arriving = steps.join(shares, "node").groupBy(F.col("next").alias("node")).agg(
            (F.sum(F.col("share") * F.col("part")) * follow).alias("arriving"))
        stored = rounds.save(shares.withColumnRenamed("share", "before").join(arriving, "node", "left")
                             .select("node", "before", F.coalesce("arriving", F.lit(0.0)).alias("arriving")))
        # whoever takes no edge is spread evenly over all nodes
        spread = (1 - stored.agg(F.sum("arriving")).first()[0]) / n_nodes
        share = F.col("arriving") + spread
        change = stored.agg(F.sum(F.abs(share - F.col("before")))).first()[0]
        shares = stored.select("node", share.alias("share"))
        rounds.drop_before_last()
        if change <= enough:
            return shares
    raise RuntimeError("visit shares did not converge")
