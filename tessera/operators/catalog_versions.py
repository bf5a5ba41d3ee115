"""Every version of every book, from the starting table and the ordered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import FORM_FIELDS, form_field_present, form_field_value
from tessera.operators.catalog import CREATE_OPS, FORM_COLUMNS, NO_SEQ, high_water_value, request_events
from tessera.operators.scan import LONG_KEY_CHUNK, last_value_before, last_values_before, next_order, with_chunks
from tessera.schemas import BOOK_COLUMNS

# Columns that no request sets: they hold their starting values until a request resets the record.
UNSET_COLUMNS = [c for c in BOOK_COLUMNS if c not in ("id", "avg_rating", *FORM_COLUMNS)]


def version_history(books: DataFrame, changes: DataFrame, votes: DataFrame, high_water: int | None = None,
                    chunk_width: int = LONG_KEY_CHUNK) -> DataFrame:
    """One row per version of a book, with the ``seq`` of the requests that began and ended it.

    Requests take effect as in :func:`tessera.operators.catalog.apply_requests`; those without effect
    leave no trace.  ``from_seq`` is NULL for books as they stood at the start, ``to_seq`` for current
    versions.  Stored books enter as the first event of their id.  An event holds a value for each column
    that it sets, so a version's value is the last one set up to its event.  The scans are cut into ranges
    of ``seq``, so the requests of a much-edited book are spread over tasks.
    """
    mark = high_water_value(books, changes) if high_water is None else high_water
    op = F.col("op")
    resets = op.isin(*CREATE_OPS, "replace")

    def set_value(value, when):
        return F.when(when, F.struct(value.alias("v")))

    requests = request_events(changes, votes, F.lit(mark)).select(
        "id", "seq", "op",
        *[set_value(form_field_value("fields", name), resets | ((op == "patch") & form_field_present("fields", name)))
          .alias(col) for name, col in FORM_FIELDS.items()],
        set_value(F.col("vote"), resets | (op == "vote")).alias("avg_rating"),
        F.when(resets, F.struct(*[F.lit(None).cast(books.schema[c].dataType).alias(c) for c in UNSET_COLUMNS]))
        .alias("unset"))
    start = books.select(
        "id", F.lit(NO_SEQ).alias("seq"), F.lit("start").alias("op"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in (*FORM_COLUMNS, "avg_rating")],
        F.struct(*UNSET_COLUMNS).alias("unset"))

    creates = op.isin("start", *CREATE_OPS)
    events = with_chunks(start.unionByName(requests), "id", "seq", chunk_width).withColumn(
        "exists", F.when(creates, True).when(op == "delete", False))
    existing = last_value_before(events, "id", "seq", "exists", "existed", chunk_width)
    # as long as a book exists, every request for it takes effect, so a version ends with the next one
    ended = next_order(existing, "id", "seq", "to_seq", chunk_width)

    # requests for a missing book may be scanned with the others: whatever creates the book later sets every column
    columns = [*FORM_COLUMNS, "avg_rating", "unset"]
    scanned = last_values_before(ended, "id", "seq", {c: f"before_{c}" for c in columns}, chunk_width)
    current = {c: F.coalesce(c, f"before_{c}") for c in columns}
    return scanned.where((creates | F.col("existed")) & (op != "delete")).select(
        "id", F.when(op != "start", F.col("seq")).alias("from_seq"), "to_seq",
        *[(current["unset"][c] if c in UNSET_COLUMNS else current[c]["v"]).alias(c)
          for c in BOOK_COLUMNS if c != "id"])
