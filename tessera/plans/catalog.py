"""Catalog jobs: read ``books`` and the request tables under ``root`` and run one operation.

Functions named ``catalog_*`` return lazy DataFrames.  The ``run_*`` jobs
persist: each writes a new books snapshot folder and never touches the
snapshot it read, so readers of the previous table are undisturbed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import catalog as ops
from tessera.operators import catalog_reports as reports
from tessera.operators.catalog_migration import Migration
from tessera.operators.catalog_versions import version_history
from tessera.schemas import BOOK_COLUMNS
from tessera.sources.documents import read_json_lines_export
from tessera.sources.files import list_folders, path_exists
from tessera.sources.jdbc import books_from_jdbc, books_to_jdbc
from tessera.sources.snapshots import latest_committed, write_new
from tessera.sources.tables import read_parquet, read_table

# Standing search texts used by the scheduled catalog reports.
DEFAULT_TITLE_SEARCH = "ter"
DEFAULT_PUBLISHED_SEARCH = "1999"


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_changes")


def _votes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_votes")


def catalog_page(spark, root, limit=6, offset=0):
    """One page of the book list in title order, with the next page's offset."""
    return ops.page(_books(spark, root), limit, offset)


def catalog_page_after(spark, root, limit=10, after=None):
    """The page of books after a (title, id) cursor."""
    return ops.page_after(_books(spark, root), limit, after)


def catalog_page_index(spark, root, page_size=6):
    """Where every list page starts, so deep pages can be fetched directly."""
    return ops.page_index(_books(spark, root), page_size)


def catalog_lookup(spark, root, ids=None):
    """Books by id; by default the books named by any change request."""
    if ids is None:
        ids = _changes(spark, root).select("id")
    return ops.lookup(_books(spark, root), ids)


def catalog_search_title(spark, root, text=DEFAULT_TITLE_SEARCH, offset=0):
    """Books whose title contains the text, ignoring case, in title order."""
    return ops.search_title(_books(spark, root), text, offset)


def catalog_search_published(spark, root, text=DEFAULT_PUBLISHED_SEARCH, offset=0):
    """Books whose publication-date text equals the text exactly, in title order."""
    return ops.search_published(_books(spark, root), text, offset)


def catalog_rating_label(spark, root):
    """Word label for each book's rating."""
    return ops.rating_labels(_books(spark, root))


def catalog_display_author(spark, root):
    """Author as displayed, with Unknown for missing authors."""
    return ops.author_display(_books(spark, root))


def catalog_duplicate_titles(spark, root):
    """Titles shared by several books once case and surrounding blanks are ignored."""
    return ops.duplicate_titles(_books(spark, root))


def catalog_books_validate(spark, root):
    """Book fields longer than the catalog's column limits."""
    return ops.length_violations(_books(spark, root))


def catalog_vote_tally(spark, root):
    """Star-vote counts and their mean per book."""
    return ops.vote_tally(_books(spark, root), _votes(spark, root))


def ratings_peak_month(spark, root):
    """The month in which each book received the most ratings."""
    return ops.peak_month(read_table(spark, root, "ratings"))


def catalog_insert(spark, root):
    """The books table with every insert request added under a generated id."""
    return ops.insert(_books(spark, root), _changes(spark, root))


def catalog_patch(spark, root):
    """The books table with only the submitted fields of each patch applied."""
    return ops.patch(_books(spark, root), _changes(spark, root))


def catalog_replace(spark, root):
    """The books table with existing books replaced by their latest version."""
    return ops.replace(_books(spark, root), _changes(spark, root))


def catalog_upsert(spark, root):
    """The books table with books replaced or created by id."""
    return ops.upsert(_books(spark, root), _changes(spark, root))


def catalog_delete(spark, root):
    """The books table without the deleted books."""
    return ops.delete(_books(spark, root), _changes(spark, root))


def catalog_rate(spark, root):
    """The books table with each rating set to its latest valid vote."""
    return ops.rate(_books(spark, root), _votes(spark, root))


def catalog_apply_changes(spark, root):
    """The books table after every request and vote, applied in seq order."""
    return ops.apply_requests(_books(spark, root), _changes(spark, root), _votes(spark, root))


def catalog_version_history(spark, root):
    """Every version of every book, with the requests that began and ended it."""
    return version_history(_books(spark, root), _changes(spark, root), _votes(spark, root))


def catalog_merge_duplicates(spark, root):
    """The books table with entries of the same title and author merged."""
    return reports.merge_duplicates(_books(spark, root))


def catalog_migrate_documents(spark, root):
    """The books table after the document store's books moved in: gaps filled, missing books added."""
    return Migration(_books(spark, root), read_table(spark, root, "book_documents")).new_books()


def catalog_search_index(spark, root):
    """Weighted words of every book, for ranked full-text search."""
    return reports.search_index(_books(spark, root))


def catalog_weekly_chart(spark, root, top=10):
    """The most voted books of every week."""
    return reports.weekly_chart(_books(spark, root), _votes(spark, root), top)


def catalog_document_import(spark, root):
    """Typed book rows from a document-store export, keyed by the store's id."""
    return ops.import_documents(read_table(spark, root, "book_documents"))


# ---------------------------------------------------------------------------
# Persisted jobs: new snapshot folders, side tables, resumable batches


CHANGE_OPS = {
    "insert": ops.insert, "patch": ops.patch, "replace": ops.replace,
    "upsert": ops.upsert, "delete": ops.delete,
}


def run_change(spark: SparkSession, op: str, books_path: str, requests_path: str, out: str) -> DataFrame:
    """Apply one kind of request to the books table and write the result to ``out/books``.

    ``rate`` reads votes; ``patch`` also writes its rejected requests to
    ``out/rejected`` and ``rate`` its invalid non-empty votes to
    ``out/invalid_votes``.  The input snapshot is never modified.
    """
    books = read_parquet(spark, books_path, "books")
    if op == "rate":
        votes = read_parquet(spark, requests_path, "book_votes")
        write_new(ops.invalid_votes(votes), f"{out}/invalid_votes")
        new = ops.rate(books, votes)
    else:
        changes = read_parquet(spark, requests_path, "book_changes")
        if op == "patch":
            write_new(ops.rejected_patches(books, changes), f"{out}/rejected")
        new = CHANGE_OPS[op](books, changes)
    write_new(new.select(*BOOK_COLUMNS), f"{out}/books")
    return spark.read.parquet(f"{out}/books")


def run_merge_duplicates(spark: SparkSession, books_path: str, out: str) -> DataFrame:
    """Write the merged books to ``out/books`` and each removed id with the kept one to ``out/merged_ids``."""
    books = read_parquet(spark, books_path, "books")
    write_new(reports.merged_ids(books), f"{out}/merged_ids")
    write_new(reports.merge_duplicates(books), f"{out}/books")
    return spark.read.parquet(f"{out}/books")


def run_migrate_documents(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Move the documents under ``root`` into its books table.

    Writes the new table to ``out/books``, each document's book to
    ``out/document_ids`` and unreadable documents to ``out/quarantine``; the
    table that was read stays as it is.
    """
    documents = read_table(spark, root, "book_documents")
    migration = Migration(_books(spark, root), documents)
    write_new(ops.unparseable_documents(documents), f"{out}/quarantine")
    write_new(migration.document_ids(), f"{out}/document_ids")
    write_new(migration.new_books(), f"{out}/books")
    return spark.read.parquet(f"{out}/books")


def run_apply_changes(spark: SparkSession, books_path: str, changes_path: str, votes_path: str,
                      store: str, steps: int = 1) -> DataFrame:
    """Apply all requests and votes in ``seq`` order, resumably, and return the final books table.

    Layout under ``store``::

        high_water-<attempt>/  the id high-water mark M, fixed by the first committed run
        steps/<seq>/rejected   patches that met no book at their point of the sequence
        steps/<seq>/invalid_votes
        steps/<seq>/books      the books table after every request with seq <= <seq>

    The requests are cut into ``steps`` seq ranges.  A step is committed once
    its books folder is; a run that stops part-way resumes from the newest
    committed step, and because requests compose in ``seq`` order the result
    equals one uninterrupted run.
    """
    start_books = read_parquet(spark, books_path, "books")
    changes = read_parquet(spark, changes_path, "book_changes")
    votes = read_parquet(spark, votes_path, "book_votes")

    mark = _stored_high_water(spark, store)
    if mark is None:
        mark_df = start_books.select("id").unionByName(changes.select("id")).agg(
            F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("m"))
        write_new(mark_df, f"{store}/high_water-{uuid.uuid4().hex[:12]}")
        mark = _stored_high_water(spark, store)

    last = latest_committed(spark, f"{store}/steps", "books")
    books = spark.read.parquet(f"{last}/books") if last else start_books
    applied = int(last.rsplit("/", 1)[1].split("-")[0]) if last else None

    seqs = changes.select("seq").unionByName(votes.select("seq"))
    if applied is not None:
        _check_resumable(spark, last, changes, seqs.where(F.col("seq") <= applied), mark)
        seqs = seqs.where(F.col("seq") > applied)
    bounds = _step_bounds(seqs, steps)
    for bound in bounds:
        lo = F.lit(applied if applied is not None else ops.NO_SEQ)
        ch = changes.where((F.col("seq") > lo) & (F.col("seq") <= bound))
        vt = votes.where((F.col("seq") > lo) & (F.col("seq") <= bound))
        # a fresh folder per attempt: an attempt that stopped before committing is left alone
        folder = f"{store}/steps/{bound:020d}-{uuid.uuid4().hex[:12]}"
        _write_step_side_tables(spark, folder, books, ch, vt, mark)
        known = changes.select("seq").unionByName(votes.select("seq")).where(F.col("seq") <= bound)
        write_new(known.agg(F.count(F.lit(1)).alias("n")), f"{folder}/request_count")
        write_new(ops.apply_requests(books, ch, vt, mark).select(*BOOK_COLUMNS), f"{folder}/books")
        books = spark.read.parquet(f"{folder}/books")
        applied = bound
    return books


def _stored_high_water(spark: SparkSession, store: str) -> int | None:
    """The id high-water mark of the first committed attempt under ``store``, if any."""
    for name in list_folders(spark, store):
        if name.startswith("high_water-") and path_exists(spark, f"{store}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{store}/{name}").first()["m"]
    return None


def _check_resumable(spark: SparkSession, last: str, changes: DataFrame, earlier: DataFrame, mark: int) -> None:
    """Refuse requests that a resumed run would skip, and ids that generated ones could clash with."""
    if path_exists(spark, f"{last}/request_count"):
        applied, given = spark.read.parquet(f"{last}/request_count").first()["n"], earlier.count()
        if applied != given:
            raise ValueError(f"{applied} requests were applied up to the last step, but {given} are given; "
                             "late requests need a new store")
    top = changes.agg(F.max("id")).first()[0]
    if top is not None and top > mark:
        raise ValueError(f"book id {top} lies above {mark}, from where new ids are generated; use a new store")


def _write_step_side_tables(spark, folder, books, ch, vt, mark):
    for name, df in (("rejected", ops.rejected_in_sequence(books, ch, mark)),
                     ("invalid_votes", ops.invalid_votes(vt))):
        write_new(df, f"{folder}/{name}")


def _step_bounds(seqs: DataFrame, steps: int) -> list[int]:
    """Upper seq bounds of ``steps`` ranges of roughly equal request counts (one small row back)."""
    if steps <= 1:
        top = seqs.agg(F.max("seq")).first()[0]
        return [] if top is None else [int(top)]
    qs = [i / steps for i in range(1, steps)]
    row = seqs.agg(F.percentile_approx("seq", qs, 10000).alias("q"), F.max("seq").alias("top")).first()
    if row["top"] is None:
        return []
    return sorted({int(x) for x in row["q"]} | {int(row["top"])})


def run_document_import(spark: SparkSession, export_path: str, out: str) -> DataFrame:
    """Read a document export with its declared schema; write typed books and a quarantine table."""
    docs = read_parquet(spark, export_path, "book_documents")
    write_new(ops.unparseable_documents(docs), f"{out}/quarantine")
    write_new(ops.import_documents(docs), f"{out}/books")
    return spark.read.parquet(f"{out}/books")


def run_json_lines_import(spark: SparkSession, export_path: str, out: str) -> DataFrame:
    """Import a JSON-lines document export: typed books to ``out/books``, bad records to ``out/quarantine``."""
    docs = read_json_lines_export(spark, export_path)
    keyed = docs.where(docs["doc_key"].isNotNull())
    write_new(ops.unparseable_documents(keyed).unionByName(docs.where(docs["doc_key"].isNull())),
              f"{out}/quarantine")
    write_new(ops.import_documents(keyed), f"{out}/books")
    return spark.read.parquet(f"{out}/books")


def run_books_validate(spark: SparkSession, books_path: str, out: str) -> DataFrame:
    """Write the fields that break the catalog's length limits to ``out/quarantine``."""
    write_new(ops.length_violations(read_parquet(spark, books_path, "books")), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def catalog_author_summary(spark, root):
    """Books, ratings and votes per displayed author."""
    return ops.author_summary(_books(spark, root), _votes(spark, root))


def catalog_similar_titles(spark, root, max_edits=2):
    """Pairs of titles that differ by at most ``max_edits`` typing errors."""
    return reports.similar_titles(_books(spark, root), max_edits)


def run_books_to_database(spark: SparkSession, books_path: str, url: str, table: str = "books",
                          mode: str = "append", properties: dict | None = None) -> None:
    """Bulk copy a books snapshot into a relational table, written from every partition."""
    books_to_jdbc(read_parquet(spark, books_path, "books"), url, table, mode, properties)


def run_books_from_database(spark: SparkSession, url: str, out: str, table: str = "books",
                            num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Bulk copy a relational books table into a new snapshot folder, read in parallel id ranges."""
    write_new(books_from_jdbc(spark, url, table, num_partitions, properties), out)
    return spark.read.parquet(out)
