"""Periodic runs: stretches of a text in which the same few words repeat again and again.

A run of period ``q`` is a longest stretch of words in which words ``q`` apart
are equal, ``q`` is the smallest such number, and the pattern fills the stretch
at least four times (and six words at least).

Runs are found as maximal pairs.  The word suffixes of a text are sorted, and
neighbours in that order are joined bottom-up into intervals of suffixes with a
common beginning, the longest first.  Two places of an interval that come from
different parts of it, follow different words and lie at most a third of the
common beginning apart are the first two repetitions of a run, and the common
beginning ends where the run does.  Nothing needs to be extended word by word.
Only the nearest earlier and later place can be such a partner, so an interval
keeps its places in order, and a smaller interval is always put into a larger one.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.word_arrays import slices

#: Repetitions and words that a run needs.
MIN_REPEATS, MIN_WORDS = 4, 6
#: No shorter common beginning belongs to a run: one word repeated ``MIN_WORDS`` times.
_MIN_COMMON = MIN_WORDS - 1

Run = tuple[int, int, int]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a string column, and where each text's words start; a NULL text has none.

    Words are parted by the six ASCII white-space characters.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    parts = lists.flatten()
    is_word = pc.greater(pc.binary_length(parts), 0)
    before = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))])
    return parts.filter(is_word), before[lists.offsets.to_numpy() - lists.offsets[0].as_py()]


def _common_beginnings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose suffixes share their beginning with another, in suffix order, and how many words
    each shares with the one before it.

    Sorts by prefix doubling: places are grouped by their first 1, 2, 4, ... words, and
    only groups of several places are looked at again.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    slots, keys = np.arange(n), words[order]
    rank = np.zeros(n + 1, np.int64)
    rank[n] = -1
    groups_by_length, shared = [], slots[:0]
    while len(slots):
        first = np.ones(len(slots) + 1, bool)
        first[1:-1] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(first)
        rank[order[slots]] = np.repeat(slots[starts[:-1]], np.diff(starts))
        slots = slots[~(first[:-1] & first[1:])]
        groups_by_length.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        length = 1 << (len(groups_by_length) - 1)
        if length * 2 > _MIN_COMMON >= length:
            shared = slots
        places = order[slots]
        keys = rank[places] * (n + 1) + rank[np.minimum(places + length, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = places[by_key], keys[by_key]
    places = order[shared]
    common = np.zeros(len(places), np.int64)
    left, right = places[:-1], places[1:]
    for level in reversed(range(len(groups_by_length))):
        groups, done = groups_by_length[level], common[1:]
        a, b = np.minimum(left + done, n), np.minimum(right + done, n)
        common[1:] += (groups[a] == groups[b]).astype(np.int64) << level
    return places, common


def find_runs(words: np.ndarray) -> list[Run]:
    """``(start, length, period)`` of every run in an array of word numbers, in order.

    Several texts can be searched at once if no word number occurs in two of them.
    """
    places, common = _common_beginnings(words)
    before = np.concatenate([[-1], words[:-1]])
    follows = dict(zip(places.tolist(), before[places].tolist()))
    period_of: dict[tuple[int, int], int] = {}

    def join(some: list[int], others: list[int], length: int) -> list[int]:
        """The places of two intervals that share ``length`` words; notes the runs that begin between them."""
        if len(some) > len(others):
            some, others = others, some
        reach = length // (MIN_REPEATS - 1)
        for place in some:
            at = bisect(others, place)
            for low, high in ((others[at - 1] if at else None, place), (place, others[at] if at < len(others) else None)):
                if low is None or high is None or high - low > reach or length + high - low < MIN_WORDS:
                    continue
                if follows[low] != follows[high]:
                    run = low, length + high - low
                    period_of[run] = min(high - low, period_of.get(run, high - low))
        if len(some) * 16 < len(others):
            for place in some:
                insort(others, place)
        else:
            others += some
            others.sort()
        return others

    open_: list[tuple[list[int], int]] = []
    last: list[int] = []
    for place, length in zip([*places.tolist(), -1], [*common.tolist(), 0]):
        while open_ and open_[-1][1] >= length:
            earlier, shared = open_.pop()
            last = join(earlier, last, shared)
        if length >= _MIN_COMMON:
            open_.append((last, length))
        last = [place]
    return sorted((start, length, period) for (start, length), period in period_of.items())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each text's runs, and the text with only the first repetition of each.

    Returns ``(doc_id, runs, collapsed_text)``, one row per row of ``docs``:
    ``runs`` holds ``(start, length, period)`` in words counted from 0, by
    start and then period, and the kept words are joined by one space.  A word
    goes if any run holds it after that run's first period.  NULL, empty and
    blank texts have no runs and become empty; repeated rows are each kept.
    Other columns of ``docs`` are not looked at.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = split_words(batch["text"])
            numbers = words.dictionary_encode()
            n_texts, n_distinct = len(first) - 1, len(numbers.dictionary)
            text_of = np.repeat(np.arange(n_texts), np.diff(first))
            runs = find_runs(text_of * n_distinct + numbers.indices.to_numpy())
            changes = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                changes[start + period] += 1
                changes[start + length] -= 1
            keep = np.cumsum(changes[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(keep)])[first]
            kept = pa.LargeListArray.from_arrays(pa.array(kept_before, pa.int64()), words.filter(pa.array(keep)))
            found = np.array(runs, np.int64).reshape(-1, 3)
            runs_before = np.searchsorted(found[:, 0], first)
            starts = found[:, 0] - first[text_of[found[:, 0]]]
            fields = pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (starts, found[:, 1], found[:, 2])], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(runs_before, pa.int32()), fields),
                 pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                names=["doc_id", "runs", "collapsed_text"])

    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {doc_id}, {schema}")


def longest_run(runs: Column) -> Column:
    """The run with the greatest length, then the smallest start and period; NULL without runs."""
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("s"),
                                                  (-r["period"]).alias("p")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best["s"]).alias("start"), best["length"].alias("length"),
                                             (-best["p"]).alias("period")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and SHA-256 of the run list and of the collapsed text."""
    found = collapse_runs(docs).withColumn("best", longest_run("runs"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
