"""Language identification with string kernels.

The kernel of two texts is the share of short byte strings that occur in both
(a blended spectrum: all lengths at once, presence only).  A bounded sample of
labelled texts is compared with a few landmark texts, which stand in for the
whole kernel matrix (Nystroem's method), and kernel ridge regression separates
each language from the rest.  As the kernel is a product of presence vectors,
the solution folds into one weight per string and language, and whole batches of
texts are scored by one matrix product.

A very long text holds nearly every short string, whatever its language.  So it is
cut into pieces that cover all of it, and their scores are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_arrays import slices

#: Lengths of the strings, in bytes of the lower-case text, and the number of slots they are hashed to.
LENGTHS = (1, 2, 3, 4)
SLOTS = 1 << 14
UNKNOWN = "und"
#: Characters of a piece at most, and pieces scored at a time.
PIECE_CHARS, TOGETHER = 50_000, 256


def presence(texts: pa.Array) -> np.ndarray:
    """For each text, which slots its strings fall into (texts by slots); NULL has none."""
    texts = pc.utf8_lower(texts.fill_null("")).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    found = np.zeros((len(texts), SLOTS), bool)
    if offsets[0] == offsets[-1]:
        return found
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * SLOTS, sizes)
    left = np.repeat(offsets[1:] - offsets[0], sizes) - np.arange(len(data))
    code = np.zeros(len(data), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        code = code[:len(data) - length + 1] * np.uint32(257) + data[length - 1:] + np.uint32(1)
        if length in LENGTHS and len(code):
            slot = (code * np.uint32(2654435761)) >> np.uint32(32 - 14)
            inside = left[:len(code)] >= length
            found.ravel()[(row[:len(code)] + slot)[inside]] = True
    return found


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pieces of about equal length that cover each text, the first piece of each text and their count."""
    texts = texts.fill_null("")
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = np.maximum(1, -(-sizes // PIECE_CHARS))
    first = np.cumsum(counts) - counts
    if counts.sum() == len(texts):
        return texts, first, counts
    steps = np.maximum(1, -(-sizes // counts))
    pieces = [text[i * step:(i + 1) * step] for text, step, n in zip(texts.to_pylist(), steps, counts) for i in range(n)]
    return pa.array(pieces, pa.string()), first, counts


def typical(texts: pa.Array) -> np.ndarray:
    """Like :func:`presence`, but of a long text the slots that at least half of its pieces fill."""
    pieces, first, counts = cut(texts)
    if len(pieces) == len(texts):
        return presence(texts)
    return np.stack([presence(pieces.slice(at, n)).mean(0) >= 0.5 for at, n in zip(first, counts)])


@dataclass
class LanguageModel:
    """Languages and the weight of each slot for each of them."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        """How much each text is like each language, about 0 to 1."""
        return found.astype(np.float32) @ self.weights / np.sqrt(np.maximum(found.sum(1), 1))[:, None]

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """The mean of the scores of each text's pieces."""
        pieces, first, counts = cut(texts)
        scores = np.concatenate([self.scores(presence(pieces.slice(i, TOGETHER))) for i in range(0, len(pieces), TOGETHER)])
        return np.add.reduceat(scores, first, axis=0) / counts[:, None]


def fit(found: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, through ``landmarks`` of the texts."""
    languages = sorted(set(labels))
    unit = found / np.sqrt(np.maximum(found.sum(1), 1))[:, None]
    marks = unit[np.linspace(0, len(unit) - 1, min(landmarks, len(unit))).astype(int)]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > values.max() * 1e-6
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = unit @ marks.T @ to_features
    wanted = np.array([[label == language for language in languages] for label in labels], float)
    solution = np.linalg.solve(features.T @ features + ridge * len(unit) * np.eye(features.shape[1]), features.T @ wanted)
    return LanguageModel(languages, (marks.T @ (to_features @ solution)).astype(np.float32))


def train(labelled: DataFrame, rows_per_language: int = 500) -> LanguageModel:
    """Fit a model on ``(doc_id, text, lang)``; of each language at most ``rows_per_language`` texts are used.

    Which texts depends on a hash of their ids.  Rows without text or language are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
              .select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= rows_per_language).select("doc_id").distinct())

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_000_000):
            packed = [row.tobytes() for row in np.packbits(typical(batch["text"]), axis=1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(packed, pa.binary())],
                                             names=["doc_id", "lang", "found"])

    # at most rows_per_language ids for each language, so small enough for every task
    sample = (labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
              .mapInArrow(strings, "doc_id long, lang string, found binary").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")]))
    if not len(sample):
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    packed = np.frombuffer(b"".join(sample["found"].to_pylist()), np.uint8).reshape(len(sample), -1)
    return fit(np.unpackbits(packed, axis=1).astype(np.float32), sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of each row; ``und`` and 0 for texts that are NULL or have no letter."""
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=1_000_000):
            has_letter = pc.match_substring_regex(batch["text"].fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            scores = model.text_scores(batch["text"])
            best = scores.argmax(1) if len(model.languages) else np.zeros(len(scores), int)
            score = scores.max(1, initial=0).clip(0, 1) * has_letter
            best = np.where(has_letter, best, len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(score.astype(float))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    return identify(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
