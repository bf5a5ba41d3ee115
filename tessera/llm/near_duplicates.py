"""Near-duplicate documents by a chosen-path similarity join on word 5-grams.

Two texts are linked if the Jaccard similarity of their sets of word 5-grams is
at least a threshold.  In each of several runs the texts are split recursively:
every text samples one token of its set (the one that a seeded hash puts first,
which two texts share with a chance equal to their similarity) and texts with
the same token stay together.  Buckets that are small enough are compared
outright; larger ones are split again.  Runs are repeated until a pair at the
threshold is missed with a chance below ``1 - recall``.

Comparing sketches first decides which texts can be linked at all; only their
5-grams travel, once, to the group where every pair is checked exactly.  Groups
of any size are handled by comparing parts of bounded size with each other, and
what leaves a task is a count and one edge per text, never a list of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_arrays import mix, slices, words_of
from tessera.operators.graph import connected_components
from tessera.session import Materializer

SHINGLE_WORDS = 5
#: Sampled tokens of a text; their lowest bytes form the sketch that estimates similarity.
SAMPLES = 128
#: Splits on the way to a bucket at most, and texts in a bucket that need no further split.
MAX_SPLITS = 3
BUCKET_TEXTS = 500
#: Texts of small groups that one call compares.
CALL_TEXTS = 4000
#: Estimated similarity below the threshold by this much rules a pair out (five standard deviations).
SLACK = 0.18

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word 5-grams, and where each text's begin (one more entry than texts).

    A text of one to four words has one shingle, made of all its words.
    """
    words = words_of(texts)
    hashes, starts = words.windows(SHINGLE_WORDS)
    of_text = np.searchsorted(words.first, starts, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = [mix(np.array([sum(int(h) * (2 * i + 3) for i, h in enumerate(words.hashes[a:b])) % 2**64], np.uint64))
             for a, b in zip(words.first[short], words.first[short + 1])]
    if len(short):
        place = np.searchsorted(of_text, short)
        hashes, of_text = np.insert(hashes, place, np.concatenate(whole)), np.insert(of_text, place, short)
    return hashes, np.searchsorted(of_text, np.arange(len(texts) + 1))


def _sketch(runs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``(node, text)`` to ``(node, paths, marks)`` for texts with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first = shingles_of(batch["text"])
            filled = np.flatnonzero(np.diff(first))
            if not len(filled):
                continue
            samples = np.stack([np.minimum.reduceat(hashes * seed, first[filled]) for seed in _SEEDS])
            paths = []
            for run in range(runs):
                path = np.full(len(filled), run + 1, np.uint64)
                for split in range(MAX_SPLITS):
                    path = mix(path + samples[(run * MAX_SPLITS + split) % SAMPLES])
                    paths.append(path)
            paths = np.stack(paths, 1).view(np.int64)
            marks = np.ascontiguousarray(samples.astype(np.uint8).T)
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(filled)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * paths.shape[1], pa.int32()), paths.ravel()),
                 pa.array([row.tobytes() for row in marks], pa.binary())],
                names=["node", "paths", "marks"])

    return sketch


def _groups(members: DataFrame, key: str, texts: str) -> DataFrame:
    """Deal out ``members`` so that texts with equal ``key`` meet, a bounded number in each call.

    ``texts`` holds the number of texts with that key.  Small groups share a
    call.  A large group is cut into parts, and each pair of parts gets a call.
    Adds ``call`` and ``part``.
    """
    rows = members.count()
    calls = max(1, math.ceil(rows / CALL_TEXTS))
    n_parts = F.ceil(F.col(texts) / BUCKET_TEXTS).cast("int")
    part = F.pmod(F.xxhash64("node", F.lit(1)), n_parts).cast("int")
    with_part = members.withColumn("_parts", n_parts).withColumn("part", F.when(F.col("_parts") > 1, part).otherwise(0))
    others = F.when(F.col("_parts") > 1, F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(F.lit(0)))
    call = F.when(F.col("_parts") > 1, F.xxhash64(key, F.least("part", "_other"), F.greatest("part", "_other"))) \
        .otherwise(F.pmod(F.xxhash64(key), F.lit(calls)))
    return with_part.withColumn("_other", F.explode(others)).withColumn("call", call).drop("_parts", "_other")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``n`` nodes' component over the edges ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]


def _similar_sketches(least: float) -> Callable[[pa.Table], pa.Table]:
    """Edges that join texts of a bucket whose sketches agree in a share of ``least`` or more."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("bucket", "ascending"), ("node", "ascending")])
        bucket, node = group["bucket"].to_numpy(), group["node"].to_numpy()
        marks = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint8).reshape(-1, SAMPLES)
        left, right, at, apart = [], [], np.arange(len(bucket)), 0
        while len(at):
            apart += 1
            at = at[at + apart < len(bucket)]
            at = at[bucket[at] == bucket[at + apart]]
            near = at[(marks[at] == marks[at + apart]).sum(1) >= least * SAMPLES]
            left.append(near)
            right.append(near + apart)
        root = _roots(len(node), np.concatenate(left), np.concatenate(right))
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[joined], "b": node[root[joined]]})

    return compare


def _shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two of ``sets`` have in common, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    number = np.cumsum(uses > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        both += has @ has.T
    return both


def _exact_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Per text of a call: how many others it is linked to, and the smallest text it hangs together with."""

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cluster", "ascending"), ("node", "ascending")])
        cluster, node, part = (group[c].to_numpy() for c in ("cluster", "node", "part"))
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
        links, root = np.zeros(len(node), np.int64), np.arange(len(node))
        edges = np.flatnonzero(np.concatenate([[True], cluster[1:] != cluster[:-1], [True]]))
        for low, high in zip(edges[:-1], edges[1:]):
            sizes = np.array([len(s) for s in sets[low:high]])
            both = _shared_shingles(sets[low:high])
            linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-6 * sizes
            np.fill_diagonal(linked, False)
            parts = part[low:high]
            if parts.min() != parts.max():  # pairs inside a part belong to that part's own call
                linked &= parts[:, None] != parts
            links[low:high] = linked.sum(1)
            root[low:high] = low + _roots(high - low, *np.nonzero(linked))
        found = np.flatnonzero(links)
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    return link


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        hashes, first = shingles_of(batch["text"])
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.binary())], names=["node", "shingles"])


def link_near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``(doc_id, text_id, class_id, n_links)`` of each row.

    ``text_id`` is equal for equal texts.  ``n_links`` counts the other texts
    whose similarity is at least ``threshold``; copies of a text count once.
    ``class_id`` is the smallest ``doc_id`` among all documents that hang
    together by copies and links.  Equal texts form a class even without words;
    a NULL text has no ``text_id`` and stays alone.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** MAX_SPLITS))
    save = Materializer(docs.sparkSession, "near-duplicates").save
    keyed = docs.select("doc_id", "text").withColumn("node", F.xxhash64("text")).where(F.col("text").isNotNull())
    texts = save(keyed.mapInArrow(_copy_free(("node", "text")), "node long, text string")
                 .mapInArrow(_sketch(runs), "node long, paths array<long>, marks binary").dropDuplicates(["node"]))

    # split recursively; a path that a text walks alone ends there
    paths = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.slice("paths", run * MAX_SPLITS + 1, MAX_SPLITS))
    open_paths, buckets = texts.select("node", F.explode(paths).alias("path")), None
    for split in range(MAX_SPLITS):
        key = F.get("path", F.lit(split)).alias("bucket")
        sizes = open_paths.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        met = save(open_paths.withColumn("bucket", key).join(sizes, "bucket"))
        small = F.lit(True) if split == MAX_SPLITS - 1 else F.col("n") <= BUCKET_TEXTS
        done = met.where(small).select("bucket", "n", "node")
        buckets = done if buckets is None else buckets.unionByName(done)
        open_paths = met.where(~small).select("node", "path")
    edges = (_groups(buckets, "bucket", "n").join(texts.select("node", "marks"), "node")
             .select("call", "bucket", "node", "marks").groupBy("call")
             .applyInArrow(_similar_sketches(threshold - SLACK), "a long, b long"))
    clusters = save(connected_components(edges).withColumnRenamed("component", "cluster"))

    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    sets = (keyed.select("node", "text").join(clusters.select("node"), "node", "left_semi")
            .mapInArrow(_copy_free(("node", "text")), "node long, text string")
            .mapInArrow(_shingle_sets, "node long, shingles binary").dropDuplicates(["node"]))
    links = save(_groups(clusters.join(sizes, "cluster"), "cluster", "n").join(sets, "node")
                 .select("call", "cluster", "node", "part", "shingles").groupBy("call")
                 .applyInArrow(_exact_links(threshold), "node long, links long, root long"))
    linked = (links.groupBy("node").agg(F.sum("links").alias("n_links"))
              .join(connected_components(links, "node", "root"), "node"))

    classes = save(docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"))
                   .join(linked, "node", "left")
                   .select("doc_id", F.col("node").alias("text_id"), F.coalesce("component", "node").alias("component"),
                           F.coalesce("n_links", F.lit(0)).alias("n_links")))
    first = classes.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return classes.join(first, "component", "left").select(
        "doc_id", "text_id", F.coalesce("first_id", "doc_id").alias("class_id"), "n_links")


def keep_one_of_each(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: the one with the smallest ``doc_id``."""
    first = link_near_duplicates(docs, **limits).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("_first"), F.coalesce("text_id", F.lit(0)).alias("_first_text"))
    keyed = docs.withColumn("_text_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).otherwise(0))
    return (keyed.join(first, F.col("doc_id").eqNullSafe(F.col("_first")) & (F.col("_text_id") == F.col("_first_text")), "left_semi")
            .dropDuplicates(["doc_id", "_text_id"]).drop("_text_id"))


def _copy_free(columns: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Leave out rows whose ``node`` came before in the same batch, so that copies cost nothing further on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch["node"].to_numpy(), return_index=True)
            yield batch.select(list(columns)).take(pa.array(np.sort(first)))

    return run


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return link_near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "class_id", "n_links")
