"""Book-catalog operations re-aimed at whole tables.

Reads (paging, lookup, search, labels) take a ``books`` DataFrame.  Changes
take ``books`` plus a DataFrame of requests (``book_changes`` rows: ``seq``,
``op``, ``id``, ``fields``) or votes (``seq``, ``id``, ``rating``), and return
the new books table.  Requests take effect in ascending ``seq``.

Batches are reduced to one row per book with aggregates such as
``max_by(value, seq)`` before they meet the books table; those aggregates are
merged map-side, so a book changed very often is never gathered into one task,
and a join never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import (FORM_FIELDS, display_author, form_field_present,
                                       form_field_value, like_pattern_contains, rating_label,
                                       star_value, trimmed_lower, vote_number)
from tessera.operators.ordering import global_positions
from tessera.operators.scan import last_value_before
from tessera.schemas import BOOKS, BOOK_COLUMNS

PAGE_COLUMNS = ["id", "title", "author", "published_date", "image_url", "avg_rating"]
FORM_COLUMNS = list(FORM_FIELDS.values())
NO_SEQ = -(1 << 62)


def page_order() -> list[Column]:
    """List order: title without case (NULL first), then id."""
    return [F.lower(F.col("title")).asc_nulls_first(), F.col("id").asc()]


# ---------------------------------------------------------------------------
# Reads


#: Offset from which a page is found by position instead of by sorting everything before it.
DEEP_OFFSET = 100_000


def page(books: DataFrame, limit: int = 6, offset: int = 0) -> DataFrame:
    """Books at positions ``offset+1 .. offset+limit`` with the next page's offset.

    ``next_offset`` is set on every row when the page is full (a full last
    page included), else NULL.  Spark keeps only ``offset + limit`` rows per
    task while sorting.  From ``DEEP_OFFSET`` on, the books are numbered in
    parallel instead; to read many deep pages use :func:`page_after` or :func:`page_index`.
    """
    if offset < DEEP_OFFSET:
        rows = books.orderBy(*page_order()).offset(offset).limit(limit).select(*PAGE_COLUMNS)
    else:
        position = F.col("position")
        wanted = global_positions(books.select("id", "title"), page_order()).where((position >= offset) & (position < offset + limit))
        rows = books.join(wanted.select("id"), "id", "left_semi").select(*PAGE_COLUMNS)
    full = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) == limit
    return rows.withColumn("next_offset", F.when(full, F.lit(offset + limit).cast("bigint"))) \
        .orderBy(*page_order())


def after_cursor(after: tuple | None) -> Column | None:
    """Rows strictly after the cursor ``(title, id)`` in list order."""
    if after is None:
        return None
    title, last_id = after
    key = F.lower(F.col("title"))
    if title is None:
        return F.col("title").isNotNull() | (F.col("id") > F.lit(last_id))
    lowered = F.lower(F.lit(title))
    return key.isNotNull() & ((key > lowered) | ((key == lowered) & (F.col("id") > F.lit(last_id))))


def page_after(books: DataFrame, limit: int = 10, after: tuple | None = None) -> DataFrame:
    """First ``limit`` books after the position cursor ``after`` (a keyset page)."""
    cond = after_cursor(after)
    rows = books if cond is None else books.where(cond)
    return rows.orderBy(*page_order()).limit(limit).select(*PAGE_COLUMNS)


def page_index(books: DataFrame, page_size: int = 6) -> DataFrame:
    """Where every page starts: page number, offset, first book and page size."""
    pos = global_positions(books.select("id", "title"), page_order())
    return (pos.withColumn("page", (F.floor(F.col("position") / page_size) + 1).cast("bigint"))
            .groupBy("page").agg(
                F.min_by("id", "position").alias("first_id"),
                F.min_by("title", "position").alias("first_title"),
                F.count(F.lit(1)).alias("n_books"))
            .select("page", ((F.col("page") - 1) * page_size).cast("bigint").alias("offset"),
                    "first_id", "first_title", "n_books"))


def _ordered_from(matches: DataFrame, offset: int) -> DataFrame:
    if offset <= 0:
        return matches.orderBy(*page_order()).select(*PAGE_COLUMNS)
    # Unlimited output after a skip: number the matches with a range-partitioned
    # sort instead of a single-task global offset.
    pos = global_positions(matches, page_order())
    return pos.where(F.col("position") >= offset).orderBy("position").select(*PAGE_COLUMNS)


def lookup(books: DataFrame, ids) -> DataFrame:
    """Books whose id is listed; each book once, unknown and NULL ids give nothing.

    ``ids`` is a Python iterable or a DataFrame with an ``id`` column (a semi
    join, for lists too large for the plan).
    """
    if isinstance(ids, DataFrame):
        return books.join(ids.select("id").where(F.col("id").isNotNull()), "id", "left_semi")
    wanted = sorted({int(i) for i in ids if i is not None})
    return books.where(F.col("id").isin(wanted))


def search_title(books: DataFrame, text: str | None, offset: int = 0) -> DataFrame:
    """Titles containing ``text`` without case; ``%`` and ``_`` are wildcards, ``\\`` is literal."""
    if not text:
        return page(books, 6, 0).select(*PAGE_COLUMNS)
    pattern = like_pattern_contains(text.lower())
    return _ordered_from(books.where(F.lower(F.col("title")).like(pattern)), offset)


def search_published(books: DataFrame, text: str | None, offset: int = 0) -> DataFrame:
    """Books whose publication-date text equals ``text`` exactly (never parsed as a date)."""
    if not text:
        return page(books, 6, 0).select(*PAGE_COLUMNS)
    return _ordered_from(books.where(F.col("published_date") == text), offset)


def rating_labels(books: DataFrame) -> DataFrame:
    return books.select("id", "avg_rating", rating_label("avg_rating").alias("rating_label"))


def author_display(books: DataFrame) -> DataFrame:
    return books.select("id", display_author("author").alias("author_display"))


def duplicate_titles(books: DataFrame) -> DataFrame:
    """Titles shared by several books once case and surrounding white space are ignored."""
    return (books.where(F.col("title").isNotNull()).withColumn("norm_title", trimmed_lower("title"))
            .groupBy("norm_title").agg(
                F.count(F.lit(1)).alias("n_books"), F.min("id").alias("min_id"),
                F.count_distinct("title").alias("n_spellings"))
            .where(F.col("n_books") >= 2))


# Declared column length limits of the catalog (characters).
LENGTH_LIMITS: dict[str, int] = {
    "author": 255, "published_date": 255, "title": 255, "image_url": 255,
    "description": 4096, "created_by": 255, "created_by_id": 255,
}


def length_violations(books: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """One row per (id, column) whose value is longer than the column's limit."""
    cols = list(limits)
    long_form = books.select("id", *cols).unpivot("id", cols, "column_name", "value")
    limit_of = None
    for c, n in limits.items():
        limit_of = F.when(F.col("column_name") == c, F.lit(n)) if limit_of is None \
            else limit_of.when(F.col("column_name") == c, F.lit(n))
    return (long_form.where(F.col("value").isNotNull())
            .select("id", "column_name", F.length("value").cast("int").alias("length"), limit_of.alias("lim"))
            .where(F.col("length") > F.col("lim")).drop("lim"))


def vote_tally(books: DataFrame, votes: DataFrame) -> DataFrame:
    """Counts per star value and their mean for each book with counting votes."""
    stars = votes.select("id", star_value("rating").alias("star")).where(F.col("star").isNotNull())
    # counted before the join, so a much-voted book brings one row per task
    return stars.groupBy("id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        *[F.count_if(F.col("star") == i).alias(f"ratings_{i}") for i in range(1, 6)],
        F.avg("star").alias("mean_rating")).join(books.select("id"), "id", "left_semi")


def peak_month(ratings: DataFrame) -> DataFrame:
    """Month with the most ratings per book (ties: smallest month), its count and the total."""
    rated = ratings.where(F.col("rates").isNotNull())
    return rated.groupBy("id").agg(
        F.max_by("month", F.struct(F.col("rates"), -F.col("month"))).alias("peak_month"),
        F.max("rates").alias("peak_rates"),
        F.sum("rates").cast("bigint").alias("total_rates"))


# ---------------------------------------------------------------------------
# Change requests


def form_values(fields: Column | str = "fields") -> list[Column]:
    """The five form columns of a request (absent fields NULL)."""
    return [form_field_value(fields, name).alias(col) for name, col in FORM_FIELDS.items()]


def book_rows(df: DataFrame, id_col: Column | str = "id") -> DataFrame:
    """Full ``books`` rows from the form columns of ``df``; every other column NULL."""
    present = set(df.columns)
    cols = []
    for f in BOOKS.fields:
        if f.name == "id":
            cols.append(F.col(id_col).cast("bigint").alias("id") if isinstance(id_col, str)
                        else id_col.cast("bigint").alias("id"))
        elif f.name in FORM_COLUMNS and f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _requests(changes: DataFrame, op: str) -> DataFrame:
    return changes.where(F.col("op") == op)


def high_water_mark(*id_frames: DataFrame) -> Column:
    """Largest id over the given frames' ``id`` columns, 0 if there is none (a scalar)."""
    marks = [F.coalesce(df.agg(F.max("id")).scalar(), F.lit(0)) for df in id_frames]
    return F.greatest(*marks) if len(marks) > 1 else marks[0]


def high_water_value(*id_frames: DataFrame) -> int:
    """The high-water mark as a number: one aggregate, one row back to the driver.

    Jobs that use the mark in several places take it as a literal so the
    plan does not repeat the max-id scans for every use.
    """
    ids = id_frames[0].select("id")
    for df in id_frames[1:]:
        ids = ids.unionByName(df.select("id"))
    return int(ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _mark(books: DataFrame, changes: DataFrame, high_water) -> Column:
    if high_water is None:
        return F.lit(high_water_value(books, changes))
    return _as_column(high_water)


def insert(books: DataFrame, changes: DataFrame, high_water: int | Column | None = None) -> DataFrame:
    """Add every insert request as a new book with id ``M + seq``.

    ``M`` is the largest id in ``books`` or among the inserts, unless given:
    ids are unique, repeatable and need no global sort.
    """
    ins = _requests(changes, "insert")
    mark = high_water_mark(books, ins) if high_water is None else _as_column(high_water)
    new = ins.select((mark + F.col("seq")).alias("id"), *form_values())
    return books.select(*BOOK_COLUMNS).unionByName(book_rows(new))


def delete(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Books whose id appears in no delete request."""
    gone = _requests(changes, "delete").select("id").where(F.col("id").isNotNull())
    return books.join(gone, "id", "left_anti")


def _latest_form(reqs: DataFrame) -> DataFrame:
    """Per id, the five form columns of its highest-seq request."""
    rec = F.struct(*form_values())
    return (reqs.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(rec, F.col("seq")).alias("r"))
            .select("id", *[F.col("r")[c].alias(c) for c in FORM_COLUMNS]))


def replace(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Existing books replaced whole by their latest replace request; unknown ids ignored."""
    latest = _latest_form(_requests(changes, "replace")).join(books.select("id"), "id", "left_semi")
    return books.join(latest.select("id"), "id", "left_anti").unionByName(book_rows(latest))


def upsert(books: DataFrame, changes: DataFrame, high_water: int | Column | None = None) -> DataFrame:
    """Replace or add books by id; an upsert without id adds a book under ``M + seq``."""
    ups = _requests(changes, "upsert")
    mark = high_water_mark(books, ups) if high_water is None else _as_column(high_water)
    latest = _latest_form(ups)
    fresh = ups.where(F.col("id").isNull()).select((mark + F.col("seq")).alias("id"), *form_values())
    return (books.join(latest.select("id"), "id", "left_anti")
            .unionByName(book_rows(latest)).unionByName(book_rows(fresh)))


def _field_updates(reqs: DataFrame) -> DataFrame:
    """Per id, for every form column, the value of the highest-seq request carrying that field.

    The value is wrapped in a struct so that "field submitted with NULL"
    (clear the column) differs from "field not submitted" (keep it).
    """
    aggs = [F.max_by(F.struct(form_field_value("fields", name).alias("v")),
                     F.when(form_field_present("fields", name), F.col("seq"))).alias(f"u_{col}")
            for name, col in FORM_FIELDS.items()]
    return reqs.groupBy("id").agg(*aggs)


def _apply_updates(books: DataFrame, updates: DataFrame) -> DataFrame:
    joined = books.join(updates, "id", "left")
    cols = []
    for c in BOOK_COLUMNS:
        if c in FORM_COLUMNS:
            u = F.col(f"u_{c}")
            cols.append(F.when(u.isNotNull(), u["v"]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def rejected_patches(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Patch requests whose id is NULL or names no book: (seq, id)."""
    pat = _requests(changes, "patch")
    return pat.join(books.select("id"), "id", "left_anti").select("seq", "id")


def patch(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite only the submitted fields; for each field the highest-seq patch wins."""
    return _apply_updates(books, _field_updates(_requests(changes, "patch")))


def valid_votes(votes: DataFrame) -> DataFrame:
    return votes.select("seq", "id", vote_number("rating").alias("value")).where(F.col("value").isNotNull())


def invalid_votes(votes: DataFrame) -> DataFrame:
    """Votes with a non-empty rating that is not a number."""
    return votes.where((F.trim(F.col("rating")) != "") & vote_number("rating").isNull()) \
        .select("seq", "id", "rating")


def latest_votes(books: DataFrame, votes: DataFrame) -> DataFrame:
    """Per known book, the value and seq of its highest-seq valid vote."""
    latest = valid_votes(votes).groupBy("id").agg(F.max_by(F.struct("value", "seq"), "seq").alias("l"))
    return latest.join(books.select("id"), "id", "left_semi") \
        .select("id", F.col("l.value").alias("avg_rating"), F.col("l.seq").alias("seq"))


def rate(books: DataFrame, votes: DataFrame) -> DataFrame:
    """Set ``avg_rating`` to each book's latest valid vote; nothing is averaged."""
    latest = latest_votes(books, votes).select("id", F.col("avg_rating").alias("_vote"))
    return books.join(latest, "id", "left").select(
        *[F.coalesce("_vote", "avg_rating").alias(c) if c == "avg_rating" else F.col(c)
          for c in BOOK_COLUMNS])


# ---------------------------------------------------------------------------
# Ordered batches of mixed requests

CREATE_OPS = ("insert", "upsert")


def request_events(changes: DataFrame, votes: DataFrame, high_water: Column) -> DataFrame:
    """Changes and valid votes as one event table keyed by the id each one targets.

    Inserts, and upserts without id, target the new id ``M + seq``.
    """
    target = F.when((F.col("op") == "insert") | ((F.col("op") == "upsert") & F.col("id").isNull()),
                    high_water + F.col("seq")).otherwise(F.col("id"))
    ch = changes.select("seq", "op", target.alias("id"), "fields",
                        F.lit(None).cast("double").alias("vote"))
    vt = valid_votes(votes).select("seq", F.lit("vote").alias("op"), "id",
                                   F.lit(None).cast(changes.schema["fields"].dataType).alias("fields"),
                                   F.col("value").alias("vote"))
    return ch.unionByName(vt).where(F.col("id").isNotNull())


def apply_requests(books: DataFrame, changes: DataFrame, votes: DataFrame,
                   high_water: int | Column | None = None) -> DataFrame:
    """The books table after applying every request and vote in ascending ``seq``.

    Sequential rules: insert adds ``M + seq``; patch sets submitted fields if
    the book exists; replace resets the record if it exists; upsert resets or
    creates; delete removes; a valid vote sets ``avg_rating`` if the book
    exists.

    Instead of folding each book's requests one by one, the final state is
    read off one aggregate per book, merged map-side: the last delete, the
    last create, the last reset (create or replace) with its form, and for
    each field the last patched value, and the last vote, with their ``seq``.
    The book exists at the end when it existed at the start and was never
    deleted, or was created after its last delete.  A patched value or a vote
    shows only if it came after the last reset.
    """
    mark = _mark(books, changes, high_water)
    seq, op = F.col("seq"), F.col("op")
    latest = lambda value, counts: F.max_by(F.struct(value.alias("v"), "seq"), F.when(counts, seq))
    last = request_events(changes, votes, mark).groupBy("id").agg(
        F.max(F.when(op == "delete", seq)).alias("deleted"),
        F.max(F.when(op.isin(*CREATE_OPS), seq)).alias("created"),
        F.max_by(F.struct("seq", *form_values()), F.when(op.isin(*CREATE_OPS, "replace"), seq)).alias("reset"),
        *[latest(form_field_value("fields", name), (op == "patch") & form_field_present("fields", name))
          .alias(f"u_{col}") for name, col in FORM_FIELDS.items()],
        latest(F.col("vote"), op == "vote").alias("u_avg_rating"))
    stored = books.select("id", F.struct(*[c for c in BOOK_COLUMNS if c != "id"]).alias("book"))
    never_deleted = F.col("book").isNotNull() & F.col("deleted").isNull()
    alive = never_deleted | (F.col("created") > F.coalesce("deleted", F.lit(NO_SEQ)))

    def final(c: str) -> Column:
        reset_value = F.col(f"reset.{c}") if c in FORM_COLUMNS else F.lit(None)
        value = F.when(F.col("reset").isNotNull(), reset_value).otherwise(F.col(f"book.{c}"))
        if c in FORM_COLUMNS or c == "avg_rating":
            later = F.col(f"u_{c}.seq") > F.coalesce("reset.seq", F.lit(NO_SEQ))
            value = F.when(later, F.col(f"u_{c}.v")).otherwise(value)
        return value.alias(c)

    return stored.join(last, "id", "full").where(alive).select(
        *["id" if c == "id" else final(c) for c in BOOK_COLUMNS])


def rejected_in_sequence(books: DataFrame, changes: DataFrame, high_water: Column | int | None = None,
                         chunk_width: int | None = None) -> DataFrame:
    """Patches that target a book which does not exist at that point of the sequence.

    Existence at a request is decided by the last create or delete before it
    (else by the starting table), found with a chunked segmented scan so a
    book with a very long history is split across tasks.
    """
    mark = _mark(books, changes, high_water)
    empty_votes = changes.sparkSession.createDataFrame([], "seq long, id long, rating string")
    events = request_events(changes, empty_votes, mark)
    flagged = events.withColumn(
        "_flag", F.when(F.col("op").isin(*CREATE_OPS), F.lit("c"))
        .when(F.col("op") == "delete", F.lit("d")))
    kwargs = {} if chunk_width is None else {"chunk_width": chunk_width}
    scanned = last_value_before(flagged, "id", "seq", "_flag", "_before", **kwargs)
    in_books = books.select("id", F.lit(True).alias("_in"))
    patches = scanned.where(F.col("op") == "patch").join(in_books, "id", "left")
    exists = F.when(F.col("_before").isNotNull(), F.col("_before") == "c").otherwise(
        F.coalesce(F.col("_in"), F.lit(False)))
    missing_id = changes.where((F.col("op") == "patch") & F.col("id").isNull()).select("seq", "id")
    return patches.where(~exists).select("seq", "id").unionByName(missing_id)


# ---------------------------------------------------------------------------
# Document-store export


#: Strings, numbers and everything between them in a JSON text.
JSON_PART = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++|[-"]'
#: Number texts that a parser may write differently, like 1.50, 1e5 or -0.
UNUSUAL_NUMBER = r"[0-9][.eE][0-9+-]|-0"


def _with_number_texts(parsed: Column, body: Column, schema: T.StructType, options: dict) -> Column:
    """``parsed`` with all numbers as they stand in ``body``.

    The body is read again with its numbers as strings, behind a mark that is taken away afterwards.
    """
    quoted = F.transform(F.regexp_extract_all(body, F.lit(JSON_PART), F.lit(0)), lambda part: F.when(
        part.rlike("^-?[0-9]"), F.concat(F.lit('"\\u0001'), part, F.lit('"'))).otherwise(part))
    marked = F.from_json(F.array_join(quoted, ""), schema, options)
    # in nested values the mark is still escaped and the number in quotes
    unmarked = lambda text: F.regexp_replace(F.regexp_replace(text, "^\x01", ""), r'"\\u0001([^"]*)"', "$1")
    holds_mark = lambda text: text.contains("\x01") | text.contains(r"\u0001")
    fields = [F.when(holds_mark(parsed[n]), parsed[n]).otherwise(unmarked(marked[n])).alias(n) for n in schema.names if n != "_corrupt"]
    return F.when(parsed.isNotNull() & parsed["_corrupt"].isNull() & body.rlike(UNUSUAL_NUMBER),
                  F.struct(*fields, parsed["_corrupt"].alias("_corrupt"))).otherwise(parsed)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse JSON bodies with an explicit schema; ``_valid`` is false for non-objects and broken JSON.

    Numbers keep their text where a field is read as text: ``1.50`` stays ``1.50``.

    The parser runs in strict mode (no single quotes, no NaN or Infinity), and
    the body must hold exactly one value, an object: wrapped in ``[`` ``]`` it
    must read as a one-element JSON array, which rejects text trailing a
    complete object and objects written back to back.
    """
    names = ["title", "author", "description", "publishedDate", "imageUrl", "createdBy",
             "createdById", "avg_rating"]
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names]
                          + [T.StructField("_corrupt", T.StringType(), True)])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = _with_number_texts(F.from_json(F.col("body"), schema, options), F.col("body"), schema, options)
    # wrapped in brackets a single value makes one element, and two with another one behind it; text
    # after the value closes the brackets early and fails the second test
    items = lambda end: F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit(end)))
    one_value = F.coalesce((items("]") == 1) & (items(",0]") == 2), F.lit(False))
    one_object = one_value & F.regexp_like(F.col("body"), F.lit(r"^\s*\{"))
    return documents.withColumn("_doc", parsed).withColumn(
        "_valid", F.coalesce(one_object & F.col("_doc").isNotNull() & F.col("_doc._corrupt").isNull(),
                             F.lit(False)))


NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def import_documents(documents: DataFrame) -> DataFrame:
    """Typed book rows keyed by the store's id; the latest export of each key wins."""
    valid = parse_documents(documents).where(F.col("_valid"))
    latest = valid.groupBy("doc_key").agg(
        F.max_by(F.col("_doc"), F.struct("exported_at", "body")).alias("d"))
    rating = F.col("d.avg_rating")
    return latest.select(
        F.col("doc_key").alias("id"), F.col("d.title").alias("title"), F.col("d.author").alias("author"),
        F.col("d.publishedDate").alias("published_date"), F.col("d.description").alias("description"),
        F.col("d.imageUrl").alias("image_url"), F.col("d.createdBy").alias("created_by"),
        F.col("d.createdById").alias("created_by_id"),
        F.when(rating.rlike(NUMBER_TEXT), rating.cast("double")).alias("avg_rating"))


def unparseable_documents(documents: DataFrame) -> DataFrame:
    return parse_documents(documents).where(~F.col("_valid")).select("doc_key", "body", "exported_at")



def author_summary(books: DataFrame, votes: DataFrame) -> DataFrame:
    """Per displayed author (missing authors grouped as ``Unknown``): books, rated books,
    mean stored rating and the star votes their books received."""
    tally = vote_tally(books, votes).select("id", "ratings_count")
    return (books.select("id", display_author("author").alias("author"), "avg_rating")
            .join(tally, "id", "left")
            .groupBy("author").agg(
                F.count(F.lit(1)).alias("n_books"),
                F.count("avg_rating").alias("n_rated"),
                F.avg("avg_rating").alias("mean_avg_rating"),
                F.coalesce(F.sum("ratings_count"), F.lit(0)).cast("bigint").alias("n_votes")))
