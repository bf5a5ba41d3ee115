"""Merged duplicates, word index, weekly charts and version history, against results written out by hand."""

import datetime as dt
import math
import re

import pytest

from conftest import canon
from tessera.operators import catalog as ops
from tessera.operators import catalog_reports as reports
from tessera.operators.catalog_versions import version_history
from tessera.plans import catalog
from tessera.schemas import BOOK_CHANGES, BOOK_COLUMNS, BOOK_VOTES, BOOKS
from tessera.sources.tables import read_table
from test_catalog import fold


def books_of(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in BOOK_COLUMNS) for r in rows], BOOKS)


@pytest.fixture
def entries(spark):
    return books_of(
        spark,
        {"id": 4, "title": " Dune\u3000", "author": "herbert", "description": "late", "ratings_1": 7},
        {"id": 2, "title": "DUNE", "author": "Herbert ", "description": None, "image_url": ""},
        {"id": 3, "title": "dune", "author": "Herbert", "description": "early", "image_url": "x"},
        {"id": 5, "title": "Dune", "author": None}, {"id": 6, "title": "Dune", "author": None},
        {"id": 7, "title": " ", "author": "Herbert"}, {"id": 8, "title": " ", "author": "Herbert"})


def test_duplicates_keep_the_first_known_values(entries):
    merged = {r.id: r for r in reports.merge_duplicates(entries).collect()}
    assert sorted(merged) == [2, 5, 6, 7, 8]
    assert (merged[2].title, merged[2].description, merged[2].image_url, merged[2].ratings_1) == ("DUNE", "early", "", 7)
    assert canon(reports.merged_ids(entries).collect()) == [(3, 2), (4, 2)]
    again = reports.merge_duplicates(reports.merge_duplicates(entries))
    assert canon(again.collect()) == canon(merged.values())


def test_merge_job_leaves_its_input(spark, entries, scratch):
    entries.write.parquet(f"{scratch}/in")
    assert catalog.run_merge_duplicates(spark, f"{scratch}/in", f"{scratch}/out").count() == 5
    assert spark.read.parquet(f"{scratch}/in").count() == 7
    assert spark.read.parquet(f"{scratch}/out/merged_ids").count() == 2


def test_words_are_weighted(spark):
    books = books_of(spark, {"id": 1, "title": "Été d'ÉTÉ", "author": "x"}, {"id": 2, "title": "d", "description": "42!"},
                     {"id": 3})
    got = canon(reports.search_index(books).collect())
    assert got == canon([("été", 1, 2, 1, 2 * math.log(3)), ("d", 1, 1, 2, math.log(1.5)), ("d", 2, 1, 2, math.log(1.5)),
                         ("x", 1, 1, 1, math.log(3)), ("42", 2, 1, 1, math.log(3))])


def test_words_of_a_repeated_id_are_counted_together(spark):
    books = books_of(spark, {"id": 1, "title": "a b"}, {"id": 1, "title": "A", "author": ""}, {"id": 2, "title": "b"}, {"id": 3})
    got = canon(reports.search_index(books.repartition(4)).collect())
    assert got == canon([("a", 1, 2, 1, 2 * math.log(4)), ("b", 1, 1, 2, math.log(2)), ("b", 2, 1, 2, math.log(2))])


def test_counted_words_are_shuffled_only_by_word(spark, sf0001):
    plan = reports.search_index(read_table(spark, sf0001, "books"))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    assert keys and all("," not in k for k in keys)


def test_weeks_begin_on_monday_in_utc(spark):
    utc = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    votes = spark.createDataFrame(
        [(1, 1, "5", utc(2024, 1, 7, 23, 59)), (2, 1, " 3 ", utc(2024, 1, 8)), (3, 2, "4", utc(2024, 1, 14, 23)),
         (4, 3, "5", utc(2024, 1, 9)), (5, 2, "4.5", utc(2024, 1, 9)), (6, 9, "5", utc(2024, 1, 9)),
         (7, 1, "1", utc(1969, 12, 31))], BOOK_VOTES)
    books = books_of(spark, {"id": 1, "title": "a"}, {"id": 2}, {"id": 3, "title": "c"})
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = reports.weekly_chart(books, votes, top=2).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    first, second, old = dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(1969, 12, 29)
    assert canon(got) == canon([(first, 1, 1, "a", 1, 5.0), (second, 1, 3, "c", 1, 5.0), (second, 2, 2, None, 1, 4.0),
                                (old, 1, 1, "a", 1, 1.0)])


@pytest.mark.parametrize("chunk_width", [2, 1 << 20])
def test_versions_are_the_states_between_requests(spark, chunk_width):
    form = lambda **f: [{"name": k, "value": v} for k, v in f.items()]
    start = [dict.fromkeys(BOOK_COLUMNS) | {"id": 1, "title": "one", "goodreads_id": 5, "avg_rating": 2.0},
             dict.fromkeys(BOOK_COLUMNS) | {"id": 2, "title": "two"}]
    steps = [("patch", 1, form(author="a")), ("patch", 3, form(author="a")), ("vote", 1, "4"), ("vote", 1, "bad"),
             ("delete", 1, None), ("patch", 1, form(title="lost")), ("replace", 1, form(title="lost")),
             ("upsert", 1, form(title="new")), ("patch", 1, form(title=None)), ("insert", None, form(title="fresh")),
             ("replace", 2, form(author="b")), ("delete", 3, None), ("vote", 2, "1"), ("patch", 2, []),
             ("delete", 2, None), ("delete", 2, None)]
    changes = [dict(seq=s, op=op, id=i, fields=f, submitted_at=None, submitted_by="u")
               for s, (op, i, f) in enumerate(steps, 1) if op != "vote"]
    votes = [dict(seq=s, id=i, rating=f, voted_at=None) for s, (op, i, f) in enumerate(steps, 1) if op == "vote"]
    frame = lambda rows, schema: spark.createDataFrame([tuple(r[n] for n in schema.names) for r in rows], schema)
    history = version_history(frame(start, BOOKS), frame(changes, BOOK_CHANGES), frame(votes, BOOK_VOTES),
                              chunk_width=chunk_width).collect()
    for s in range(len(steps) + 1):
        upto = lambda rows: [r for r in rows if r["seq"] <= s]
        state, _ = fold(start, upto(changes), upto(votes), mark=3)
        then = [r for r in history if (r.from_seq or 0) <= s and (r.to_seq is None or r.to_seq > s)]
        assert canon([[r[c] for c in BOOK_COLUMNS] for r in then]) == canon(
            [[r[c] for c in BOOK_COLUMNS] for r in state.values()])
    assert sorted((r.from_seq or 0, r.to_seq) for r in history if r.id == 1) == [(0, 1), (1, 3), (3, 5), (8, 9), (9, None)]
    assert sorted((r.from_seq or 0, r.to_seq) for r in history if r.id == 2) == [(0, 11), (11, 13), (13, 14), (14, 15)]


def test_versions_with_repeated_and_unnamed_requests(spark):
    changes = spark.createDataFrame(
        [(1, None, 1, None, None, "u")] + 2 * [(2, "patch", 1, [("title", "new")], None, "u")]
        + 2 * [(3, "delete", 1, None, None, "u")], BOOK_CHANGES)
    votes = spark.createDataFrame([(4, 1, "5", None), (5, 2, "5", None)], BOOK_VOTES)
    history = version_history(books_of(spark, {"id": 1, "title": "old"}, {"id": 2}), changes, votes)
    # a request without a name ends a version and begins none; a repeated one begins a version each time
    assert canon(history.select("id", "from_seq", "to_seq", "title", "avg_rating").collect()) == canon(
        [(1, None, 1, "old", None), (1, 2, 2, "new", None), (1, 2, 3, "new", None), (2, None, 5, None, None), (2, 5, None, None, 5.0)])


def test_versions_shuffle_each_request_once(spark, sf0001):
    tables = [read_table(spark, sf0001, t) for t in ("books", "book_changes", "book_votes")]
    history = version_history(*tables)
    history.collect()
    final = history._jdf.queryExecution().executedPlan().toString().split("Initial Plan ==")[0]
    # no book has many requests here, so nothing is left of the steps that join the parts of a long history
    assert final.count("- Exchange") == 1


def test_current_versions_are_the_applied_table(spark, sf0001):
    tables = [read_table(spark, sf0001, t) for t in ("books", "book_changes", "book_votes")]
    current = version_history(*tables).where("to_seq IS NULL").select(*BOOK_COLUMNS)
    assert canon(current.collect()) == canon(ops.apply_requests(*tables).collect())


def test_requests_are_summed_up_before_they_meet_a_book(spark, sf0001):
    tables = [read_table(spark, sf0001, t) for t in ("books", "book_changes", "book_votes")]
    plan = ops.apply_requests(*tables)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Aggregate")
