"""Move the books of a document store into the catalog.

A stored record is the same book as a catalog entry of equal title and author.
Records are first reduced to one row per book, which then meets the catalog
once, so a book exported thousands of times costs no more than one row there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.catalog import high_water_value, import_documents
from tessera.operators.catalog_reports import entry_keys
from tessera.operators.ordering import global_positions
from tessera.schemas import BOOK_COLUMNS, BOOKS
from tessera.session import Materializer

SAME_BOOK = ["title_key", "author_key", "own_id"]


def _keyed(entries: DataFrame) -> DataFrame:
    """Entries with keys that are never NULL; ``own_id`` keeps those without title or author apart."""
    return entries.select("*", *entry_keys()).withColumns(
        {key: F.coalesce(F.col(key).cast("string"), F.lit("")) for key in SAME_BOOK})


class Migration:
    """Where each record of ``documents`` goes, and the books table that results.

    Records of a book that ``books`` has go to its smallest id.  The others
    form new books, numbered after the largest id in the order of their
    smallest ``doc_key``.  Documents that cannot be read are left out.
    """

    def __init__(self, books: DataFrame, documents: DataFrame):
        self.books = books
        store = Materializer(books.sparkSession, "migration")
        self.records = store.save(_keyed(import_documents(documents)))
        self.columns = [c for c in self.records.columns if c in BOOK_COLUMNS and c != "id"]
        first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in self.columns]
        known = _keyed(books.select("id", "title", "author")).where("own_id = ''").groupBy(*SAME_BOOK).agg(
            F.min("id").alias("book_id"))
        found = store.save(self.records.groupBy(*SAME_BOOK).agg(F.min("id").alias("doc_key"), *first)
                           .join(known, SAME_BOOK, "left"))
        self.known = found.where(F.col("book_id").isNotNull())
        mark = high_water_value(books)
        self.added = global_positions(found.where(F.col("book_id").isNull()), [F.col("doc_key")]).withColumn(
            "book_id", F.col("position") + mark + 1)

    def new_books(self) -> DataFrame:
        """The whole books table: gaps filled from the records, then the new books."""
        filling = self.known.select(F.col("book_id").alias("id"), F.struct(*self.columns).alias("record"))
        filled = [F.coalesce(c, F.col("record")[c].cast(BOOKS[c].dataType)).alias(c) if c in self.columns else F.col(c)
                  for c in BOOK_COLUMNS]
        new = self.added.select("book_id", *self.columns)
        full = [F.col(c).cast(BOOKS[c].dataType) if c in self.columns else F.lit(None).cast(BOOKS[c].dataType).alias(c)
                for c in BOOK_COLUMNS if c != "id"]
        return self.books.join(filling, "id", "left").select(*filled).unionByName(
            new.select(F.col("book_id").alias("id"), *full))

    def document_ids(self) -> DataFrame:
        """``doc_key`` of every record with the ``id`` of its book."""
        placed = self.known.select(*SAME_BOOK, "book_id").unionByName(self.added.select(*SAME_BOOK, "book_id"))
        return self.records.select(*SAME_BOOK, F.col("id").alias("doc_key")).join(placed, SAME_BOOK).select(
            "doc_key", F.col("book_id").alias("id"))
