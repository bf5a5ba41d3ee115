"""Byte-level BPE encoding and decoding as a tree reduction over text segments.

The encoding of a text is built from the encodings of its halves.  Joining two
neighbours re-encodes only a window around their border: it grows on each side
until it reaches a place where a word is followed by white space.  No match of
the split pattern crosses such a place, whatever lies around it, so the tokens
outside the window are final.  Decoding concatenates the bytes of the parts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: Split pattern of the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word's end before white space.  Python's white space includes all of the pattern's.
STABLE = re.compile(r"(?<=\S)(?=[ \t\n\r])")
#: Characters encoded in one go at the leaves of the tree.
LEAF_CHARS = 8192


@lru_cache(maxsize=2)
def load_ranks(path: str):
    """The encoding of a rank file (base64 token and rank per line)."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _last_stable(text: str, low: int, high: int) -> int:
    """Last stable place inside ``text[low:high]``, looked for in a growing window; else ``low``."""
    width = 64
    while True:
        start = max(low, high - width)
        found = [m.start() for m in STABLE.finditer(text[start:high])]
        if found:
            return start + found[-1]
        if start == low:
            return low
        width *= 2


def _first_stable(text: str, low: int, high: int) -> int:
    """First stable place inside ``text[low:high]``, looked for in a growing window; else ``high``."""
    width = 64
    while True:
        end = min(high, low + width)
        found = STABLE.search(text[low:end])
        if found:
            return low + found.start()
        if end == high:
            return high
        width *= 2


def _tokens_of(encoding, tokens: list[int], n_bytes: int, from_end: bool) -> int:
    """How many tokens at the start (or end) of ``tokens`` make up exactly ``n_bytes``."""
    taken = 0
    for count, token in enumerate(reversed(tokens) if from_end else tokens):
        if taken == n_bytes:
            return count
        taken += len(encoding.decode_single_token_bytes(token))
    return len(tokens)


def encode(encoding, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Ids of ``text``, equal to ``encoding.encode_ordinary(text)``."""

    def part(low: int, high: int) -> list[int]:
        if high - low <= leaf_chars:
            return encoding.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = part(low, middle), part(middle, high)
        start, end = _last_stable(text, low, middle), _first_stable(text, middle, high)
        open_left = _tokens_of(encoding, left, len(text[start:middle].encode()), from_end=True)
        open_right = _tokens_of(encoding, right, len(text[middle:end].encode()), from_end=False)
        del left[len(left) - open_left:]
        left += encoding.encode_ordinary(text[start:end])
        left += right[open_right:]
        return left

    return part(0, len(text))


def decode(encoding, tokens: list[int], leaf_tokens: int = 4 * LEAF_CHARS) -> bytes:
    """Bytes of ``tokens``: the bytes of their parts, one after the other."""
    return b"".join(encoding.decode_bytes(tokens[i:i + leaf_tokens]) for i in range(0, len(tokens), leaf_tokens))


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """All columns of ``docs`` but ``text``, with ``ids`` and the ``decoded`` bytes.

    A NULL text is encoded like an empty one: no ids and no bytes.
    """
    others = [c for c in docs.columns if c not in ("text", "ids", "decoded")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_ranks(rank_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [encode(encoding, text or "") for text in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in others), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([decode(encoding, x) for x in ids], pa.binary())],
                    names=[*others, "ids", "decoded"])

    source = docs.select(*others, "text")
    schema = source.drop("text").schema.add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return source.mapInArrow(run, schema)


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, SHA-256 of the ids as text and of the decoded bytes."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(docs, rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
