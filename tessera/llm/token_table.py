"""Token ids of a corpus as an ORC table, written in document order and read stripe by stripe.

Documents are range-partitioned by id and each range is encoded and written by
one task, so files, stripes and rows follow document order.  ORC stores the ids
with integer run-length encoding and keeps a row index and a Bloom filter on
``doc_id``: a reader looking for a few documents skips all other stripes, and a
reader of everything takes one stripe per task.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_dir

#: Letters of Latin scripts, and ASCII signs without the apostrophe, which may begin a contraction.
LETTERS, SIGNS = "[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]", "!-&(-/:-@\\[-`{-~"
#: A piece is white space and the word after it, or the signs that follow the letters of a word.  Byte-level
#: BPE never merges across these places, so pieces can be encoded one by one.
PIECES = re.compile(rf" ?{LETTERS}++(?![^{SIGNS} \n])|\s*\S+|\s+")
#: Pieces that the tokenizer splits into a line break or tab, if any, and one run of letters.
PLAIN_PIECE = re.compile(f"([\n\r\t]?)( ?{LETTERS}+)")
#: Separators that Python counts as white space and the tokenizers do not.
UNSURE = re.compile("[\x1c-\x1f]")
#: Distinct pieces remembered by one Python worker; the half not seen for longest is forgotten first.
CACHED_PIECES = 1_500_000


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # pieces are remembered here, so the model would only copy each new one into a second memory
    tokenizer.model._resize_cache(0)
    return tokenizer


@lru_cache(maxsize=1)
def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte, by byte value."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = "".join(letter for _, letter in sorted(_byte_letters().items()))


class PieceEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer file; remembers the ids of each distinct piece."""

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = _tokenizer(path)
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece)
        if found is None:
            plain = PLAIN_PIECE.fullmatch(piece)
            if not plain:
                found = array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
            elif plain[2] == piece:
                letters, _ = charmap_decode(piece.encode(), "strict", BYTE_LETTERS)
                found = array("i", [token.id for token in self.tokenize(letters)]).tobytes()
            else:
                found = self[plain[1]] + self[plain[2]]
        self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of one text as 32-bit integers."""
        if len(self) > CACHED_PIECES // 2:
            self.older = dict(self)
            self.clear()
        if UNSURE.search(text):
            return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that they share its remembered pieces."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``(doc_id, ids)`` of each row, in row order; a NULL text has only the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = piece_encoder(tokenizer_file), array("i", [end_id]).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                parts = [encoder.encode(text or "") + end for text in batch["text"].to_pylist()]
                offsets = np.cumsum([0, *(len(p) // 4 for p in parts)])
                ids = pa.array(np.frombuffer(b"".join(parts), "i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)],
                    names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write ``(doc_id, ids, n_tokens, part, row)`` as ORC at ``path``, in ascending ``doc_id`` order.

    ``part`` is the range a row belongs to and ``row`` its place there.  Rows
    with equal ids follow each other in the order of their texts; rows without
    an id come first.  ``path`` must not exist.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (encode_documents(ordered, tokenizer_file, end_id)
     .withColumn("n_tokens", F.size("ids").cast("long"))
     .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
     .write.mode("errorifexists")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.row.index.stride", "1000").orc(path))


def token_offsets(table: DataFrame) -> DataFrame:
    """Per document of a written table: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  Each part is summed
    on its own; only one total per part is spread to all tasks.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            crcs = [zlib.crc32(values[a:b].astype("<u4", copy=False)) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["row"], pa.array(np.diff(offsets), pa.int64()),
                 pa.array(crcs, pa.int64())],
                names=["doc_id", "part", "row", "n_tokens", "ids_crc32"])

    sums = table.select("doc_id", "part", "row", "ids").mapInArrow(
        summarise, "doc_id long, part int, row long, n_tokens long, ids_crc32 long")
    totals = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    # one row per written part: bounded by the number of partitions, not by the data
    return (sums.withColumn("in_part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("part_start") + F.col("in_part")).alias("start"), "n_tokens", "ids_crc32"))


def token_table(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, write the ORC token table and summarise it from its files."""
    path = work_dir(spark, "token-table")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_table(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file)
    return token_offsets(spark.read.orc(path))
