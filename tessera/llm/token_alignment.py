"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Where a token of the first and one of the second end at the same byte, the
two are linked.  A first pass aligns every text and counts each task's links.
The distinct pairs of token ids get a minimal perfect hash function, which
gives each pair its place in a dense vector of counts; the tasks' vectors are
added up in a tree.  A second pass aligns the texts again and looks their
links up.  Each place also keeps its pair, so that an unknown one cannot pass
for another.

Linked tokens end alike, so the shorter one is an ending of the longer.  There
are therefore no more distinct pairs than the two vocabularies have bytes (some
hundred thousand), however large the corpus is: the hash function and the
counts fit on the driver and in every task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import SPLIT_PATTERN
from tessera.llm.token_table import _byte_letters
from tessera.llm.word_arrays import mix, slices
from tessera.session import Materializer

#: White space and the word after it.  No token of either tokenizer crosses the end of a word
#: before a blank or line feed, so such pieces can be aligned one by one.
PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Texts with other white space are aligned in one piece.
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Distinct pieces remembered by one Python worker before it starts afresh, and aligned in one go.
CACHED_PIECES, PIECES_AT_ONCE = 600_000, 5_000
#: Counts in one row of a summed vector, and vectors added up by one task.
SLICE, FAN_IN = 65_536, 32


class PairIndex:
    """Minimal perfect hash function: gives ``n`` distinct 64-bit keys the numbers from 0 to ``n - 1``.

    Each level hashes the keys that are left to some slots.  Those alone in
    theirs are settled; their number is how many slots before it are settled.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left = [], keys.astype(np.uint64)
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            self.levels.append(alone)
            left = left[~alone[slots]]
        sizes = [np.count_nonzero(level) for level in self.levels]
        self.ranks = [np.cumsum(level) + before for level, before in zip(self.levels, np.cumsum([-1, *sizes]))]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._places(keys.astype(np.uint64))] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, n_slots: int) -> np.ndarray:
        return (mix(keys + np.uint64(level << 56)) % np.uint64(n_slots)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (settled, rank) in enumerate(zip(self.levels, self.ranks)):
            slots = self._slots(keys[left], level, len(settled))
            here = settled[slots]
            places[left[here]] = rank[slots[here]]
            left = left[~here]
        return places

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for keys that the function was not made for."""
        places = self._places(keys.astype(np.uint64))
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return np.where(known, places, -1)


def _byte_bpe(path: str):
    """The byte-level BPE of a ``tokenizers`` file; special tokens in a text are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    byte_of = {letter: byte for byte, letter in _byte_letters().items()}
    ranks = {bytes(byte_of[c] for c in entry): token for entry, token in vocabulary.items()}
    return tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges that begin at ``starts``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Aligner:
    """Aligns pieces of text between a byte-level BPE and a ``sentencepiece`` model.

    Every distinct piece gets a number.  Row ``i`` of ``sizes`` holds how many
    tokens of each tokenizer and how many groups piece ``i`` has, -1 where a tokenizer changes the text;
    its links stand in ``pairs`` from ``first_pair[i]``, its groups as text in ``groups[i]``.
    """

    def __init__(self, first_file: str, second_file: str, with_groups: bool):
        from sentencepiece import SentencePieceProcessor

        self.first, self.with_groups = _byte_bpe(first_file), with_groups
        self.first_bytes = [b""] * self.first.n_vocab
        for token in range(self.first.n_vocab):
            try:
                self.first_bytes[token] = self.first.decode_single_token_bytes(token)
            except KeyError:  # numbers without an entry
                continue
        self.second = SentencePieceProcessor(model_file=second_file)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        #: Every id as it is written inside and at the end of its half of a group.
        self.spelled = [f"{i}{mark}" for n, marks in ((len(self.first_bytes), ",|"), (len(self.second_bytes), ",;"))
                        for mark in marks for i in range(n)]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.first_pair = np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []

    def _align(self, pieces: list[str]) -> None:
        """Align new pieces, all in one text behind a first word that counts for nothing."""
        text = " a" + "".join(pieces)
        raw = text.encode()
        first = self.first.encode_ordinary(text)
        second = self.second.encode(text[1:], num_threads=1)
        same = (b"".join(map(self.first_bytes.__getitem__, first)) == raw
                == b"".join(map(self.second_bytes.__getitem__, second)))
        first, second = np.array(first), np.array(second)
        a_ends, b_ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        piece_ends = np.cumsum([2, *(len(p.encode()) for p in pieces)])
        last_group = np.searchsorted(ends, piece_ends)
        if not same or not np.array_equal(ends[last_group], piece_ends):
            if len(pieces) == 1:
                self._keep(pieces, np.full((1, 3), -1), np.zeros(0, np.int64), [""])
            else:
                self._align(pieces[:len(pieces) // 2])
                self._align(pieces[len(pieces) // 2:])
            return
        a_last, b_last = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        tokens = np.stack([a_last[last_group] + 1, b_last[last_group] + 1, last_group + 1], axis=1)
        texts = []
        if self.with_groups:
            # first all tokens of one tokenizer, then those of the other, group by group
            spelled = np.concatenate([first, second + 2 * len(self.first_bytes)])
            spelled[a_last] += len(self.first_bytes)
            spelled[len(first) + b_last] += len(self.second_bytes)
            group = np.concatenate([2 * np.searchsorted(ends, a_ends), 2 * np.searchsorted(ends, b_ends) + 1])
            parts = list(map(self.spelled.__getitem__, spelled[np.argsort(group, kind="stable")].tolist()))
            cuts = (tokens[:, 0] + tokens[:, 1]).tolist()
            texts = ["".join(parts[low:high]) for low, high in zip(cuts, cuts[1:])]
        pairs = (first[a_last] << 32) | second[b_last]
        self._keep(pieces, np.diff(tokens, axis=0), pairs[last_group[0] + 1:], texts)

    def _keep(self, pieces: list[str], sizes: np.ndarray, pairs: np.ndarray, groups: list[str]) -> None:
        self.number.update(zip(pieces, range(len(self.number), len(self.number) + len(pieces))))
        self.groups += groups
        self._new.append((sizes, pairs))

    def number_pieces(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pieces of all texts, each with a blank in front, and where each text's pieces start."""
        if len(self.number) > CACHED_PIECES:
            self.forget()
        found, alone = [], set()
        for text in texts:
            pieces = [] if not text else [" " + text] if OTHER_SPACE.search(text) else PIECES.findall(" " + text)
            if pieces and (len(pieces) == 1 or pieces[-1][-1] in " \n"):
                alone.add(pieces[-1])  # nothing may follow white space, or a text with unusual kinds of it
            found.append(pieces)
        new = set(chain.from_iterable(found)).difference(self.number)
        for piece in new & alone:
            self._align([piece])
        together = list(new - alone)
        for at in range(0, len(together), PIECES_AT_ONCE):
            self._align(together[at:at + PIECES_AT_ONCE])
        if self._new:
            sizes, pairs = zip(*self._new)
            self.sizes = np.concatenate([self.sizes, *sizes])
            self.pairs = np.concatenate([self.pairs, *pairs])
            n_pairs = np.maximum(self.sizes[:, 2], 0)
            self.first_pair = np.cumsum(n_pairs) - n_pairs
            self._new = []
        first = np.cumsum([0, *map(len, found)])
        return np.fromiter(map(self.number.__getitem__, chain.from_iterable(found)), np.int64, int(first[-1])), first

    def links(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of the given pieces one after the other, and how many each has."""
        n_pairs = np.maximum(self.sizes[numbers, 2], 0)
        return self.pairs[_ranges(self.first_pair[numbers], n_pairs)], n_pairs


@lru_cache(maxsize=1)
def _aligner(first_file: str, second_file: str, with_groups: bool) -> Aligner:
    """One aligner for all tasks of a Python worker, so that they share its remembered pieces."""
    return Aligner(first_file, second_file, with_groups)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros_like(values[:1]), np.cumsum(values, axis=0)])[first], axis=0) \
        if len(values) else np.zeros((len(first) - 1, *values.shape[1:]), np.int64)


def count_links(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """``(pair, links)`` per task: how often it saw each pair of token ids (first id * 2**32 + second id) linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first_file, second_file, with_groups=False)
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in slices(batches):
            numbers, first = aligner.number_pieces(batch["text"].to_pylist())
            changed = _sums((aligner.sizes[numbers, 0] < 0).astype(np.int64), first) > 0
            numbers = numbers[~np.repeat(changed, np.diff(first))]
            times = np.bincount(numbers)
            seen = np.flatnonzero(times)
            if len(seen):
                found, sizes = aligner.links(seen)
                pairs = np.concatenate([pairs, found])
                links = np.concatenate([links, np.repeat(times[seen], sizes)])
                pairs, place = np.unique(pairs, return_inverse=True)
                links = np.bincount(place, links).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], names=["pair", "links"])

    return docs.select("text").mapInArrow(count, "pair long, links long")


def sum_links(partial: DataFrame, index: PairIndex) -> np.ndarray:
    """Total links of each pair, in the order of ``index``: dense vectors of all tasks, added up in a tree."""

    def vector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(index.keys), np.int64)
        for batch in batches:
            np.add.at(counts, index(batch["pair"].to_numpy()), batch["links"].to_numpy())
        for at in range(0, len(counts), SLICE):
            yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([counts[at:at + SLICE]])], names=["at", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([c.values.to_numpy() for c in table["counts"]], axis=0)
        return pa.table({"part": table["part"][:1], "at": table["at"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})

    schema = "part int, at long, counts array<long>"
    vectors = partial.mapInArrow(vector, "at long, counts array<long>").select(F.spark_partition_id().alias("part"), "at", "counts")
    n_parts = partial.rdd.getNumPartitions()
    while n_parts > 1:
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("part", "at").applyInArrow(add, schema)
        n_parts = -(-n_parts // FAN_IN)
    rows = sorted(vectors.select("at", "counts").toArrow().to_pylist(), key=lambda row: row["at"])
    return np.concatenate([np.zeros(0, np.int64), *(row["counts"] for row in rows)])


def align_documents(docs: DataFrame, first_file: str, second_file: str) -> DataFrame:
    """Per row of ``docs``: ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.

    The first tokenizer encodes a blank and the text, the second the text, to which it adds
    the blank itself.  ``groups`` lists the ids between places where tokens of
    both end, as ``a1,a2|b1;a3|b2,b3``.  A link counts as best if no other
    first token is linked to its second token more often in the whole corpus; ``count_sum``
    adds up the corpus-wide counts of the text's links.  NULL and empty texts, and those that a tokenizer
    changes, have zeros and no groups.  Repeated rows each count.
    """
    spark = docs.sparkSession
    partial = Materializer(spark, "token-links").save(count_links(docs, first_file, second_file))
    # no more rows than the vocabularies have bytes, see above
    index = PairIndex(partial.select("pair").distinct().toArrow()["pair"].to_numpy())
    counts = sum_links(partial, index)
    second_ids = (index.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(second_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second_ids, counts)
    shared = spark.sparkContext.broadcast((index, counts, counts == highest[second_ids]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (index, counts, is_best) = _aligner(first_file, second_file, with_groups=True), shared.value
        for batch in slices(batches):
            numbers, first = aligner.number_pieces(batch["text"].to_pylist())
            seen, place = np.unique(numbers, return_inverse=True)
            pairs, n_pairs = aligner.links(seen)
            links = index(pairs)
            if (links < 0).any():
                raise ValueError("the texts have changed since their links were counted")
            per_piece = _sums(np.stack([np.ones_like(links), is_best[links], counts[links]], axis=1),
                              np.cumsum([0, *n_pairs]))
            sizes = np.concatenate([aligner.sizes[numbers], per_piece[place]], axis=1)
            changed = _sums((sizes[:, 0] < 0).astype(np.int64), first) > 0
            sums = np.where(changed[:, None], 0, _sums(sizes, first))
            groups = ["" if odd else "".join(map(aligner.groups.__getitem__, numbers[low:high].tolist()))[:-1]
                      for odd, low, high in zip(changed, first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, sums.T), pa.array(groups, pa.string())], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {doc_id}, {', '.join(f'{n} long' for n in names[1:-1])}, groups string")


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment figures of every document, with SHA-256 of its groups (empty if it has none)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(spark.read.parquet(f"{root}/documents.parquet"),
                              os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
