"""Passages that repeat an earlier document, found by looking up windows of 13 words.

The corpus is cut into reference blocks of documents.  Every block indexes the
13-word windows of its texts, and the indexes are merged by hash range, so that
each window is traced to the smallest ``doc_id`` in which it starts.  Words
under a window that an earlier document has are removed.  Neighbouring windows
that lead to the same document are reported together as one factor; the longest
possible factors are not sought, as the removed words do not depend on them.

A block sends each window once, with its smallest document, however often it
occurs there; a line that fills a third of the corpus costs one entry per block.
Windows are compared by 64-bit hashes of their words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.word_arrays import Words, words_of

#: Bytes of text in a reference block, and indexed windows in one merge; they set the memory of a task.
BLOCK_BYTES = 6_000_000
MERGED_WINDOWS = 1_500_000
#: Documents without an id count as later than all others.
NO_ID = np.iinfo(np.int64).max

INDEX = "range long, block long, hashes binary, sources binary"
ANSWER = "block long, hashes binary, sources binary"
RESULT = ("doc_id long, n_words long, n_removed long, kept_text string, "
          "factors array<struct<start: int, n_words: int, source_id: long>>")


def _planes(values: np.ndarray) -> bytes:
    """64-bit integers as eight runs of bytes, so that equal high bytes compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, dtype=np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(dtype).ravel()


def _rising(values: np.ndarray) -> bytes:
    """Sorted integers as planes of their differences."""
    return _planes(np.diff(values, prepend=np.uint64(0)))


def _from_rising(data: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(data), dtype=np.uint64)


class _Block:
    """Documents of one block in id order, with their windows and each window's first document here."""

    def __init__(self, docs: pa.Table, size: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = self.docs["doc_id"].fill_null(NO_ID).to_numpy()
        texts = self.docs["text"].combine_chunks()
        self.words: Words = words_of(texts)
        self.hashes, self.starts = self.words.windows(size)
        self.of_doc = self.ids[np.searchsorted(self.words.first, self.starts, "right") - 1]
        self.order = np.argsort(self.hashes, kind="stable")
        in_order = self.hashes[self.order]
        self.is_first = np.ones(len(in_order), bool)
        self.is_first[1:] = in_order[1:] != in_order[:-1]

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct window hashes in rising order, and the smallest id with each."""
        chosen = self.order[self.is_first]
        return self.hashes[chosen], self.of_doc[chosen]

    def sources(self, hashes: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Smallest id in which each window starts, given what other blocks answered."""
        known, local = self.index()
        if len(hashes):
            local = local.copy()
            local[np.searchsorted(known, hashes)] = sources
        found = np.empty(len(self.hashes), np.int64)
        found[self.order] = local[np.cumsum(self.is_first) - 1]
        return found


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """Per document its text without words that repeat an earlier document, and the factors found.

    A word goes if any window of ``size`` words around it also starts in a
    document with a smaller ``doc_id``.  Returns ``doc_id, n_words, n_removed,
    kept_text`` (kept words joined by one space) and ``factors`` (place, length
    in words, and document followed).  NULL and empty texts have no words.
    Rows with equal ids are kept side by side: neither is earlier.  Rows
    without an id come after all others.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    bits = max(0, math.ceil(math.log2(max(1, total / 6 / MERGED_WINDOWS))))
    keyed = docs.select("doc_id", "text").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks)))

    def index(group: pa.Table) -> pa.Table:
        block = _Block(group, size)
        hashes, sources = block.index()
        edges = np.searchsorted(hashes, [np.uint64(k << (64 - bits)) for k in range(1, 1 << bits)])
        edges = [0, *edges, len(hashes)]
        rows = [(k, _rising(hashes[a:b]), _planes(sources[a:b]))
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        return pa.table({"range": pa.array([r[0] for r in rows], pa.int64()),
                         "block": pa.array([group["block"][0].as_py()] * len(rows), pa.int64()),
                         "hashes": pa.array([r[1] for r in rows], pa.binary()),
                         "sources": pa.array([r[2] for r in rows], pa.binary())})

    def merge(group: pa.Table) -> pa.Table:
        """Tell each block which of its windows start in a smaller document of another block."""
        hashes = [_from_rising(x) for x in group["hashes"].to_pylist()]
        sources = [_from_planes(x, np.int64) for x in group["sources"].to_pylist()]
        all_hashes, all_sources = np.concatenate(hashes), np.concatenate(sources)
        order = np.argsort(all_hashes, kind="stable")
        in_order = all_hashes[order]
        first = np.flatnonzero(np.concatenate([[True], in_order[1:] != in_order[:-1]]))
        smallest = np.empty_like(all_sources)
        smallest[order] = np.repeat(np.minimum.reduceat(all_sources[order], first),
                                    np.diff(first, append=len(order)))
        answers, at = [], 0
        for block, own, source in zip(group["block"].to_pylist(), hashes, sources):
            best = smallest[at:at + len(own)]
            at += len(own)
            earlier = best < source
            if earlier.any():
                answers.append((block, _rising(own[earlier]), _planes(best[earlier])))
        return pa.table({"block": pa.array([a[0] for a in answers], pa.int64()),
                         "hashes": pa.array([a[1] for a in answers], pa.binary()),
                         "sources": pa.array([a[2] for a in answers], pa.binary())})

    def factor(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(group, size)
        hashes = [_from_rising(x) for x in answers["hashes"].to_pylist()]
        sources = [_from_planes(x, np.int64) for x in answers["sources"].to_pylist()]
        source = block.sources(np.concatenate([np.zeros(0, np.uint64), *hashes]),
                               np.concatenate([np.zeros(0, np.int64), *sources]))
        found = source < block.of_doc
        starts, source = block.starts[found], source[found]
        change = np.zeros(len(block.words.hashes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + size, -1)
        removed = np.cumsum(change)[:-1] > 0
        first = block.words.first
        # a factor ends where the next window leads elsewhere or the text ends
        follows = np.zeros(len(starts), bool)
        follows[1:] = (np.diff(starts) == 1) & (source[1:] == source[:-1])
        heads = np.flatnonzero(~follows)
        lengths = np.diff(heads, append=len(starts)) + size - 1
        doc = np.searchsorted(first, starts[heads], "right") - 1
        of_doc = np.searchsorted(doc, np.arange(len(block.ids) + 1))
        factors = pa.StructArray.from_arrays(
            [pa.array(starts[heads] - first[doc], pa.int32()), pa.array(lengths, pa.int32()),
             pa.array(source[heads], pa.int64())], ["start", "n_words", "source_id"])
        kept = []
        for text, low, high in zip(block.docs["text"].to_pylist(), first[:-1], first[1:]):
            words = (text or "").encode().split()
            gone = removed[low:high]
            if gone.any():
                words = [word for word, out in zip(words, gone.tolist()) if not out]
            kept.append(b" ".join(words))
        return pa.table({
            "doc_id": block.docs["doc_id"],
            "n_words": pa.array(block.words.counts, pa.int64()),
            "n_removed": pa.array(np.diff(np.concatenate([[0], np.cumsum(removed)])[first]), pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "factors": pa.ListArray.from_arrays(pa.array(of_doc, pa.int32()), factors)})

    answers = keyed.groupBy("block").applyInArrow(index, INDEX).groupBy("range").applyInArrow(merge, ANSWER)
    return keyed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(factor, RESULT)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and SHA-256 of the kept text of every document."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
