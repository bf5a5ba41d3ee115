"""Pairs of texts that a few typing errors turn into each other.

A text is cut into two segments more than errors are allowed.  An error spoils
one segment at most, so two of them stand unchanged in the other text, moved by
no more places than characters were added or removed.  Texts therefore meet on
two shared segments, half their length, instead of being compared with
all others; only those that meet are measured.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import Materializer

#: Groups into which texts so short that all of them are similar are dealt.
SHORT_GROUPS = 16


def _moves(added: int, max_edits: int, n_segments: int) -> list[tuple[int, ...]]:
    """How far unchanged segments may have moved in a text with ``added`` more characters."""
    return [places for places in product(range(-max_edits, max_edits + 1), repeat=n_segments)
            if sum(abs(b - a) for a, b in zip((0, *places), (*places, added))) <= max_edits]


def _explode(texts: DataFrame, names: list[str], rows: list[tuple]) -> DataFrame:
    """Each text with each of some constant rows."""
    options = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, row)]) for row in rows])
    return texts.select("id", "text", F.length("text").alias("size"), F.explode(options).alias("o")).select("id", "text", "size", "o.*")


def _part(start: Column, end: Column) -> Column:
    return F.col("text").substr((start + 1).cast("int"), (end - start).cast("int"))


def _segment_keys(texts: DataFrame, max_edits: int, longer: bool) -> DataFrame:
    """Keys of two segments each, as they stand in a text or (``longer``) as shorter texts may have them."""
    n = max_edits + 2
    rows = [(added, i, j, *moves) for added in range(max_edits + 1) for i, j in combinations(range(n), 2)
            for moves in _moves(added, max_edits, 2)] if longer else [(0, i, j, 0, 0) for i, j in combinations(range(n), 2)]
    options = _explode(texts, ["added", "i", "j", "move_i", "move_j"], rows).withColumn("length", F.col("size") - F.col("added"))
    cut = lambda i: F.floor(i * F.col("length") / n)
    ends = [(cut(F.col(s)) + F.col(f"move_{s}"), cut(F.col(s) + 1) + F.col(f"move_{s}")) for s in ("i", "j")]
    inside = [(start >= 0) & (end <= F.col("size")) for start, end in ends]
    return options.where((F.col("length") >= n) & inside[0] & inside[1]).select(
        "id", F.xxhash64("length", "i", "j", *[_part(*e) for e in ends]).alias("key"))


def _letter_keys(texts: DataFrame, max_edits: int, longer: bool) -> DataFrame:
    """The same for texts with fewer characters than segments: one character of theirs is left unchanged."""
    letters = range(max_edits + 1)
    rows = [(added, i, *moves) for added in letters for i in letters for moves in _moves(added, max_edits, 1)] if longer \
        else [(0, i, 0) for i in letters]
    options = _explode(texts, ["added", "i", "move"], rows).withColumn("length", F.col("size") - F.col("added"))
    at = F.col("i") + F.col("move")
    fits = (F.col("i") < F.col("length")) & (F.col("length") < max_edits + 2) & (at >= 0) & (at < F.col("size"))
    return options.where(fits & (F.col("size") > max_edits) if longer else fits).select(
        "id", F.xxhash64("length", "i", _part(at, at + 1)).alias("key"))


def _short_keys(texts: DataFrame, max_edits: int, longer: bool) -> DataFrame:
    """Texts of at most ``max_edits`` characters are all similar: each meets every group of them."""
    short = texts.where(F.length("text") <= max_edits)
    groups = F.explode(F.array(*[F.lit(i).cast("long") for i in range(SHORT_GROUPS)])) if longer else F.pmod(F.xxhash64("text"), F.lit(SHORT_GROUPS).cast("long"))
    return short.select("id", groups.alias("key"))


def similar_texts(texts: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of ``texts`` (id, text; both without repeats) within ``max_edits`` edits: ``(id_a, id_b, edits)``.

    One edit adds, removes or replaces one character.  Each pair is listed
    once, in no particular order of its two ids.
    """
    tables = Materializer(texts.sparkSession, "similar-texts")
    texts = tables.save(texts.select("id", "text"))
    found = None
    for keys in (_segment_keys, _letter_keys, _short_keys):
        met = keys(texts, max_edits, longer=False).alias("a").join(keys(texts, max_edits, longer=True).alias("b"), "key") \
            .where("a.id != b.id").select(F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"))
        found = met if found is None else found.unionByName(met)
    sides = [texts.select(F.col("id").alias(f"id_{s}"), F.col("text").alias(f"text_{s}")) for s in ("a", "b")]
    return (found.distinct().join(sides[0], "id_a").join(sides[1], "id_b")
            .select("id_a", "id_b", F.levenshtein("text_a", "text_b", max_edits).alias("edits")).where("edits >= 0"))
