"""Nearest neighbours by inner product with one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard builds a hierarchical
graph, stored as flat arrays of neighbour numbers.  A task holds the graphs of
several shards and reads all queries once, block by block; every graph answers
a block before the next one is read.  The answers are merged within the task,
then over all tasks.  Vectors are inserted and queries are walked many at a
time, so every step is one NumPy operation over all of them.

The largest inner product is not a distance, and graphs need one.  So the graph
is built on vectors with one more component that brings all to equal length:
among those, the nearest to a query is the one with the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a shard, and vector components in all graphs of a task, which set its memory.
SHARD_ROWS = 25_000
TASK_COMPONENTS = 16_000_000
#: Neighbours per vector on the upper levels; the ground level has twice as many.
NEIGHBOURS = 16
#: Candidates kept while linking and while answering.
LINK_WIDTH, SEARCH_WIDTH = 64, 160
#: Vectors inserted, or queries walked, at a time.
TOGETHER = 256
#: Queries that a task holds at a time.
QUERY_ROWS = 2_000


@dataclass
class Graph:
    """Vectors of one shard and their neighbours: ``levels[l]`` is an array (vectors, slots), -1 for none."""

    vectors: np.ndarray
    levels: list[np.ndarray]
    top: np.ndarray
    entry: int

    def walk(self, queries: np.ndarray, starts: np.ndarray, level: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest found for each query on one level: numbers (-1: none) and products."""
        links, n = self.levels[level], len(queries)
        rows = np.arange(n)
        seen = np.zeros((n, len(self.vectors)), bool)
        found = np.full((n, width), -1)
        score = np.full((n, width), -np.inf, np.float32)
        tried = np.ones((n, width), bool)
        found[:, 0], tried[:, 0] = starts, False
        score[:, 0] = np.einsum("nd,nd->n", queries, self.vectors[starts])
        seen[rows, starts] = True
        while len(rows):
            best = np.where(tried[rows], -np.inf, score[rows]).argmax(1)
            rows, best = rows[~tried[rows, best]], best[~tried[rows, best]]
            if not len(rows):
                break
            tried[rows, best] = True
            near = links[found[rows, best]]
            new = (near >= 0) & ~seen[rows[:, None], near]
            seen[rows[:, None], np.where(near >= 0, near, found[rows, best][:, None])] = True
            products = np.einsum("nd,nkd->nk", queries[rows], self.vectors[near])
            products[~new] = -np.inf
            all_found = np.concatenate([found[rows], near], 1)
            all_score = np.concatenate([score[rows], products], 1)
            all_tried = np.concatenate([tried[rows], ~new], 1)
            kept = np.argpartition(-all_score, width - 1, 1)[:, :width]
            found[rows] = np.take_along_axis(all_found, kept, 1)
            score[rows] = np.take_along_axis(all_score, kept, 1)
            tried[rows] = np.take_along_axis(all_tried, kept, 1)
        order = np.argsort(-score, 1, kind="stable")
        score = np.take_along_axis(score, order, 1)
        return np.where(np.isfinite(score), np.take_along_axis(found, order, 1), -1), score

    def descend(self, queries: np.ndarray, to_level: np.ndarray | int) -> np.ndarray:
        """Where each query arrives when it follows the graph down to just above ``to_level``."""
        at = np.full(len(queries), self.entry)
        for level in range(int(self.top[self.entry]), 0, -1):
            moving = np.flatnonzero(np.broadcast_to(to_level, len(queries)) < level)
            if len(moving):
                at[moving] = self.walk(queries[moving], at[moving], level, 1)[0][:, 0]
        return at


def _spread(vectors: np.ndarray, base: np.ndarray, near: np.ndarray, slots: int) -> np.ndarray:
    """Choose up to ``slots`` of ``near`` (best first) per row of ``base``, preferring different directions.

    A candidate that is nearer to a chosen one than to the base is left for the end.
    """
    valid = near >= 0
    points = vectors[near]
    to_base = np.einsum("nd,nkd->nk", base, points)
    among = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        covered = (chosen & (among[:, k] > to_base[:, k, None])).any(1)
        chosen[:, k] = valid[:, k] & ~covered & (chosen.sum(1) < slots)
    rank = np.where(chosen, 0, np.where(valid, 1, 2))
    order = np.argsort(rank, 1, kind="stable")[:, :slots]
    picked = np.take_along_axis(near, order, 1)
    return np.pad(picked, ((0, 0), (0, slots - picked.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray, seed: int = 0) -> Graph:
    """Insert all vectors, a batch at a time; each links to what it finds and is linked back."""
    n = len(vectors)
    longest = np.einsum("nd,nd->n", vectors, vectors)
    lifted = np.concatenate([vectors, np.sqrt(np.maximum(longest.max() - longest, 0))[:, None]], 1).astype(np.float32)
    top = (-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(NEIGHBOURS)).astype(int)
    slots = [NEIGHBOURS * 2] + [NEIGHBOURS] * int(top.max())
    graph = Graph(lifted, [np.full((n, s), -1) for s in slots], top, 0)
    done = 1
    while done < n:
        new = np.arange(done, min(n, done + min(TOGETHER, done)))
        at = graph.descend(lifted[new], top[new])
        for level in range(int(min(top[graph.entry], top[new].max())), -1, -1):
            here = np.flatnonzero(top[new] >= level)
            if not len(here):
                continue
            near, _ = graph.walk(lifted[new[here]], at[here], level, LINK_WIDTH)
            at[here] = near[:, 0]
            graph.levels[level][new[here]] = _spread(lifted, lifted[new[here]], near, NEIGHBOURS * 2 if level == 0 else NEIGHBOURS)
            _link_back(graph, level, new[here])
        highest = new[top[new].argmax()]
        if top[highest] > top[graph.entry]:
            graph.entry = int(highest)
        done = int(new[-1]) + 1
    return graph


def _link_back(graph: Graph, level: int, new: np.ndarray) -> None:
    """Add each new vector to its neighbours' lists; full lists keep their best spread."""
    links = graph.levels[level]
    targets, source = links[new].ravel(), np.repeat(new, links.shape[1])
    source, targets = source[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    source, targets = source[order], targets[order]
    nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
    if not len(nodes):
        return
    added = np.full((len(nodes), counts.max()), -1)
    added[np.repeat(np.arange(len(nodes)), counts), np.arange(len(targets)) - np.repeat(first, counts)] = source
    near = np.concatenate([links[nodes], added], 1)
    products = np.einsum("nd,nkd->nk", graph.vectors[nodes], graph.vectors[near])
    order = np.argsort(-np.where(near >= 0, products, -np.inf), 1, kind="stable")
    links[nodes] = _spread(graph.vectors, graph.vectors[nodes], np.take_along_axis(near, order, 1), links.shape[1])


def search(graph: Graph, queries: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` nearest found for each query, best first, -1 for none."""
    flat = np.concatenate([queries, np.zeros((len(queries), 1))], 1).astype(np.float32)
    width = max(k, min(SEARCH_WIDTH, len(graph.vectors)))
    found = [graph.walk(part, graph.descend(part, 0), 0, width)[0][:, :k]
             for part in (flat[i:i + TOGETHER] for i in range(0, len(flat), TOGETHER))]
    return np.concatenate(found) if found else np.zeros((0, k), int)


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` as doubles, without vectors that are NULL, zero or not all finite."""
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(parts, lambda x: x != 0)) \
        .select("vec_id", parts.alias("embedding"))


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([np.asarray(x) for x in rows["embedding"].to_pylist()])


class Shard:
    """The graph of one shard's vectors, with their ids."""

    def __init__(self, base: pa.Table, k: int):
        base = base.sort_by("vec_id")
        self.ids, self.matrix = base["vec_id"].to_numpy(), _matrix(base)
        # copies of a vector are one point of the graph; only its k + 1 smallest ids can be among k answers
        _, point, copy_of = np.unique(self.matrix.view(f"V{self.matrix.itemsize * self.matrix.shape[1]}").ravel(),
                                      return_index=True, return_inverse=True)
        self.order = np.argsort(copy_of, kind="stable")
        self.first = np.searchsorted(copy_of[self.order], np.arange(len(point) + 1))
        self.copies = np.minimum(np.diff(self.first), k + 1)
        self.graph, self.k = build_graph(self.matrix[point]), min(k + 1, len(point))

    def answer(self, asked: pa.RecordBatch) -> pa.RecordBatch:
        """``query_id, vec_id, score`` of what is found for each query."""
        wanted = _matrix(asked)
        found = search(self.graph, wanted, self.k)
        row, column = np.nonzero(found >= 0)
        chosen = found[row, column]
        times = self.copies[chosen]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, member = np.repeat(row, times), self.order[np.repeat(self.first[chosen], times) + place]
        ids, own = self.ids[member], asked["vec_id"].to_numpy()[row]
        other = ids != own
        return pa.RecordBatch.from_pydict({"query_id": own[other], "vec_id": ids[other], "score": np.einsum(
            "nd,nd->n", self.matrix[member[other]], wanted[row[other]])})


def best_of(answers: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """The ``k`` best answers to each query, ties by smaller ``vec_id``."""
    query, vec, score = (np.concatenate([a[c].to_numpy() for a in answers]) for c in ("query_id", "vec_id", "score"))
    order = np.lexsort((vec, -score, query))
    in_order = query[order]
    kept = order[np.arange(len(order)) - np.searchsorted(in_order, in_order) < k]
    return pa.RecordBatch.from_pydict({"query_id": query[kept], "vec_id": vec[kept], "score": score[kept]})


def answer_in_order(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answers from rows sorted by ``task``, ``asked`` and ``shard``: the vectors of a task's shards come first,
    then the queries, block by block."""
    number, base, graphs = None, [], []
    for batch in batches:
        kind = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("task", "asked", "shard")], 1)
        cuts = [0, *(np.flatnonzero((np.diff(kind, axis=0) != 0).any(1)) + 1), len(kind)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            task, asked, shard = kind[low].tolist()
            if base and (task, asked, shard) != number:
                graphs.append(Shard(pa.Table.from_batches(base), k))
                base = []
            if number is None or task != number[0]:
                graphs = []
            number = task, asked, shard
            if not asked:
                base.append(batch.slice(low, high - low))
                continue
            for at in range(low, high if graphs else low, QUERY_ROWS):
                block = batch.slice(at, min(QUERY_ROWS, high - at))
                yield best_of([graph.answer(block) for graph in graphs], k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, without the query itself.

    Both frames have ``vec_id`` and ``embedding``.  Vectors that are NULL, zero
    or not finite take no part, nor do those whose length is not the most common
    one of ``vectors`` (of equally common ones, the greatest).  Returns
    ``query_id, rank, vec_id, score``, ties by smaller ``vec_id``; the score is
    computed on the given vectors in double precision.  Rows with repeated ids
    are vectors of their own.
    """
    length = F.size("embedding")
    vectors, queries = usable(vectors), usable(queries)
    common = vectors.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    size, n = common or (1, 0)
    vectors, queries = vectors.where(length == size), queries.where(length == size)
    shards = max(1, math.ceil(n / shard_rows))
    # all cores get work, and none more graphs than its memory allows
    tasks = max(math.ceil(shards * shard_rows * size / TASK_COMPONENTS), vectors.sparkSession.sparkContext.defaultParallelism)
    tasks = min(shards, tasks)
    shard = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards))
    every_task = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long")))

    rows = (vectors.select("vec_id", "embedding", shard.alias("shard"), F.lit(False).alias("asked"))
            .withColumn("task", F.pmod("shard", F.lit(tasks)))
            .unionByName(queries.select("vec_id", "embedding", F.lit(0).cast("long").alias("shard"), F.lit(True).alias("asked"),
                                        every_task.alias("task"))))
    per_task = (rows.repartition("task").sortWithinPartitions("task", "asked", "shard")
                .mapInArrow(lambda batches: answer_in_order(batches, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (per_task.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
