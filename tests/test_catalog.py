"""Catalog reads and changes: paging laws, search rules, and ordered batches against a sequential fold."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import catalog as ops
from tessera.schemas import BOOK_CHANGES, BOOK_COLUMNS, BOOK_VOTES, BOOKS
from tessera.sources.tables import read_table

FORM = {"title": "title", "author": "author", "publishedDate": "published_date",
        "imageUrl": "image_url", "description": "description"}


def fold(books, changes, votes, mark=None):
    """Apply requests one at a time in seq order: the rules written out as plain Python."""
    state = {b["id"]: dict(b) for b in books}
    if mark is None:
        ids = [b["id"] for b in books] + [c["id"] for c in changes if c["id"] is not None]
        mark = max(ids) if ids else 0

    def form(fields):
        out = {}
        for f in fields or []:
            if f["name"] in FORM:
                out[FORM[f["name"]]] = f["value"]
        return out

    def blank(i):
        return {c: (i if c == "id" else None) for c in BOOK_COLUMNS}

    def vote(r):
        t = None if r is None else r.strip(" ")
        return float(t) if t is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None

    events = sorted([("c", c["seq"], c) for c in changes] + [("v", v["seq"], v) for v in votes],
                    key=lambda e: e[1])
    rejected = []
    for kind, seq, e in events:
        i = e["id"]
        if kind == "v":
            n = vote(e["rating"])
            if n is not None and i in state:
                state[i]["avg_rating"] = n
            continue
        op = e["op"]
        if op == "insert" or (op == "upsert" and i is None):
            r = blank(mark + seq)
            r.update(form(e["fields"]))
            state[mark + seq] = r
        elif op == "upsert":
            r = blank(i)
            r.update(form(e["fields"]))
            state[i] = r
        elif op == "patch":
            if i is not None and i in state:
                state[i].update(form(e["fields"]))
            else:
                rejected.append((seq, i))
        elif op == "replace" and i in state:
            r = blank(i)
            r.update(form(e["fields"]))
            state[i] = r
        elif op == "delete":
            state.pop(i, None)
    return state, rejected


def rows_of(df):
    return sorted((tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c]
                         for c in BOOK_COLUMNS) for r in df), key=repr)


def load(spark, root):
    b, c, v = (read_table(spark, root, n) for n in ("books", "book_changes", "book_votes"))
    return b, c, v, [r.asDict() for r in b.collect()], [r.asDict(recursive=True) for r in c.collect()], \
        [r.asDict() for r in v.collect()]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_apply_requests_equals_sequential_fold(spark, request, which):
    b, c, v, books, changes, votes = load(spark, request.getfixturevalue(which))
    expected, rejected = fold(books, changes, votes)
    got = ops.apply_requests(b, c, v).collect()
    assert rows_of([g.asDict() for g in got]) == rows_of(expected.values())
    got_rej = sorted(tuple(r) for r in ops.rejected_in_sequence(b, c, chunk_width=64).collect())
    assert got_rej == sorted(rejected)


def test_split_batches_compose(spark, sf001):
    b, c, v, books, changes, votes = load(spark, sf001)
    expected, _ = fold(books, changes, votes)
    mark = max([x["id"] for x in books] + [x["id"] for x in changes if x["id"] is not None])
    seqs = sorted([x["seq"] for x in changes] + [x["seq"] for x in votes])
    cut = seqs[len(seqs) // 3]
    first = ops.apply_requests(b, c.where(F.col("seq") <= cut), v.where(F.col("seq") <= cut), mark).checkpoint()
    final = ops.apply_requests(first, c.where(F.col("seq") > cut), v.where(F.col("seq") > cut), mark)
    assert rows_of([g.asDict() for g in final.collect()]) == rows_of(expected.values())


@pytest.mark.parametrize("op", ["insert", "patch", "replace", "upsert", "delete"])
def test_single_operation_equals_fold(spark, sf001, op):
    b, c, v, books, changes, votes = load(spark, sf001)
    sub = [x for x in changes if x["op"] == op]
    mark = None
    if op in ("insert", "upsert"):
        ids = [x["id"] for x in books] + [x["id"] for x in sub if x["id"] is not None]
        mark = max(ids)
    expected, _ = fold(books, sub, [], mark)
    got = getattr(ops, op)(b, c).collect()
    assert rows_of([g.asDict() for g in got]) == rows_of(expected.values())


def test_rate_equals_fold(spark, odd):
    b, c, v, books, changes, votes = load(spark, odd)
    expected, _ = fold(books, [], votes)
    assert rows_of([g.asDict() for g in ops.rate(b, v).collect()]) == rows_of(expected.values())


def small_books(spark, titles):
    rows = [tuple([i + 1] + [None] * 3 + [t] + [None] * 12) for i, t in enumerate(titles)]
    return spark.createDataFrame(rows, BOOKS)


def test_list_scenario_pages(spark):
    books = small_books(spark, [f"Book {i}" for i in range(1, 12)])
    first = ops.page(books, limit=10).collect()
    assert [r.title for r in first] == ["Book 1", "Book 10", "Book 11"] + [f"Book {i}" for i in range(2, 9)]
    assert {r.next_offset for r in first} == {10}
    second = ops.page(books, limit=10, offset=10).collect()
    assert [(r.title, r.next_offset) for r in second] == [("Book 9", None)]


def test_null_title_first_and_full_last_page(spark):
    books = small_books(spark, ["b", None, "a", "C", "a", "d"])
    got = ops.page(books, limit=6).collect()
    assert got[0].title is None and {r.next_offset for r in got} == {6}
    assert ops.page(books, limit=6, offset=6).count() == 0


def test_pages_and_cursors_visit_every_book_once(spark, sf001):
    books = read_table(spark, sf001, "books")
    whole = [r.id for r in books.orderBy(*ops.page_order()).collect()]
    by_offset, offset = [], 0
    while True:
        page = ops.page(books, 97, offset).collect()
        by_offset += [r.id for r in page]
        if len(page) < 97:
            break
        offset += 97
    assert by_offset == whole
    by_cursor, after = [], None
    while True:
        page = ops.page_after(books, 101, after).collect()
        if not page:
            break
        by_cursor += [r.id for r in page]
        after = (page[-1].title, page[-1].id)
    assert by_cursor == whole
    index = ops.page_index(books, 97).orderBy("page").collect()
    assert [r.first_id for r in index] == whole[::97]
    assert sum(r.n_books for r in index) == len(whole)


def test_search_wildcards_backslash_and_offset(spark):
    books = small_books(spark, ["abc", "a_c", "X a\\c", "ABC", None, "zzz"])
    # "_" matches any one character, the backslash included
    got = [r.title for r in ops.search_title(books, "a_c").collect()]
    assert got == ["a_c", "abc", "ABC", "X a\\c"]
    assert [r.title for r in ops.search_title(books, "a\\c").collect()] == ["X a\\c"]
    assert [r.title for r in ops.search_title(books, "a_c", offset=1).collect()] == ["abc", "ABC", "X a\\c"]
    assert ops.search_title(books, "").count() == 6


def test_labels_and_author_display(spark):
    rows = [tuple([i, None, a] + [None] * 6 + [r] + [None] * 7)
            for i, (a, r) in enumerate([(None, 4.0), ("", 4.3), (" ", 5.0), ("Ann", None)], start=1)]
    books = spark.createDataFrame(rows, BOOKS)
    labels = [r.rating_label for r in ops.rating_labels(books).orderBy("id").collect()]
    assert labels == ["Good", "Not rated yet", "Excelent", "Not rated yet"]
    authors = [r.author_display for r in ops.author_display(books).orderBy("id").collect()]
    assert authors == ["Unknown", "Unknown", " ", "Ann"]


def test_patch_keeps_absent_fields_and_null_clears(spark):
    books = spark.createDataFrame([tuple([1, None, "Auth", "1999", "Old"] + [None] * 12)], BOOKS)
    fields = lambda *kv: [{"name": k, "value": v} for k, v in kv]
    changes = spark.createDataFrame([
        (1, "patch", 1, fields(("title", "T1"), ("title", "T2")), None, "u"),
        (2, "patch", 1, fields(("publishedDate", None), ("isbn", "x")), None, "u"),
        (3, "patch", 99, fields(("title", "lost")), None, "u"),
    ], BOOK_CHANGES)
    r = ops.patch(books, changes).first()
    assert (r.title, r.author, r.published_date) == ("T2", "Auth", None)
    assert [tuple(x) for x in ops.rejected_patches(books, changes).collect()] == [(3, 99)]
    replaced = ops.replace(books, changes.withColumn("op", F.lit("replace"))).collect()
    assert [(r.id, r.title, r.author, r.published_date) for r in replaced] == [(1, None, None, None)]


def test_insert_ids_start_after_high_water_mark(spark):
    empty = spark.createDataFrame([], BOOKS)
    changes = spark.createDataFrame([(1, "insert", None, [], None, "u"), (2, "insert", None, [], None, "u")],
                                    BOOK_CHANGES)
    assert sorted(r.id for r in ops.insert(empty, changes).collect()) == [1, 2]


def test_vote_validity(spark):
    # made-up votes covering every validity rule
    votes = spark.createDataFrame(
        [(i, 1, r, None) for i, r in enumerate(["5", " 4", "4.5", "0", "6", "", None, "five", "3,5", "٣"])],
        BOOK_VOTES)
    valid = sorted(r.value for r in ops.valid_votes(votes).collect())
    assert valid == [0.0, 4.0, 4.5, 5.0, 6.0]
    assert sorted(r.rating for r in ops.invalid_votes(votes).collect()) == ["3,5", "five", "٣"]


def test_vote_tally_counts_repeats(spark):
    books = small_books(spark, ["a"])
    votes = spark.createDataFrame([(1, 1, "5", None), (2, 1, "5", None), (3, 1, " 3", None),
                                   (4, 1, "4.0", None), (5, 2, "1", None)], BOOK_VOTES)
    r = ops.vote_tally(books, votes).collect()
    assert [(x.id, x.ratings_count, x.ratings_5, x.ratings_3, x.mean_rating) for x in r] == [(1, 3, 2, 1, 13 / 3)]


def test_document_import_matches_python_json(spark, sf001):
    import json
    docs = read_table(spark, sf001, "book_documents")
    best = {}
    for d in docs.collect():
        try:
            o = json.loads(d.body)
        except ValueError:
            continue
        if isinstance(o, dict):
            key = (d.exported_at, d.body)
            if d.doc_key not in best or key > best[d.doc_key][0]:
                best[d.doc_key] = (key, o)

    def text(v):
        return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    def num(v):
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
            return float(v)
        return None

    names = ["title", "author", "publishedDate", "description", "imageUrl", "createdBy", "createdById"]
    expected = {k: tuple([k] + [text(o.get(n)) for n in names] + [num(o.get("avg_rating"))])
                for k, (_, o) in best.items()}
    got = {r.id: tuple(r) for r in ops.import_documents(docs).collect()}
    assert got == expected
    bad = {r.doc_key for r in ops.unparseable_documents(docs).collect()}
    assert bad and not (bad & set(got) - set(expected))


def form_change(seq, op, book_id, **fields):
    return (seq, op, book_id, [{"name": k, "value": v} for k, v in fields.items()], None, "tester")


def test_add_edit_delete_scenarios(spark, scratch):
    from tessera.sources.snapshots import empty_books, empty_table, write_new
    books = empty_books(spark)
    assert empty_table(spark, "ratings").count() == 0
    add = spark.createDataFrame([form_change(1, "insert", None, title="Test Book", author="Test Author",
                                             publishedDate="Test Date Published",
                                             description="Test Description")], BOOK_CHANGES)
    added = ops.insert(books, add)
    row = added.first()
    assert (row.title, row.author, row.published_date, row.description) == (
        "Test Book", "Test Author", "Test Date Published", "Test Description")
    first = write_new(added, f"{scratch}/v1")
    edit = spark.createDataFrame([form_change(2, "patch", row.id, title="Updated Title")], BOOK_CHANGES)
    edited = ops.patch(spark.read.parquet(first), edit)
    assert [(r.id, r.title, r.author) for r in edited.collect()] == [(row.id, "Updated Title", "Test Author")]
    second = write_new(edited, f"{scratch}/v2")
    gone = spark.createDataFrame([form_change(3, "delete", row.id)], BOOK_CHANGES)
    deleted = ops.delete(spark.read.parquet(second), gone)
    assert ops.lookup(deleted, [row.id]).count() == 0
    assert ops.delete(deleted, gone).count() == 0
    # every earlier snapshot still reads as it was written
    assert [r.title for r in spark.read.parquet(first).collect()] == ["Test Book"]
    assert [r.title for r in spark.read.parquet(second).collect()] == ["Updated Title"]


def test_cursor_from_a_null_title_and_empty_search_texts(spark):
    books = small_books(spark, [None, None, "b", "A"])
    first = ops.page_after(books, limit=1).collect()
    assert [(r.id, r.title) for r in first] == [(1, None)]
    rest = ops.page_after(books, limit=10, after=(None, 1)).collect()
    assert [r.id for r in rest] == [2, 4, 3]
    assert [r.id for r in ops.page_after(books, limit=10, after=("a", 4)).collect()] == [3]
    assert ops.search_published(books, None).count() == 4
    assert ops.search_published(books, "").columns == ops.PAGE_COLUMNS


def test_document_validity_is_strict_json(spark):
    from tessera.schemas import BOOK_DOCUMENTS
    # made-up export bodies: well-formed, lenient-parser traps and broken ones
    bodies = {"ok": '{"title": "a"}', "padded": '  {"title": "b"}  ', "escaped": '{"title": "\\u00e9"}',
              "single_quotes": "{'title': 'a'}", "nan": '{"avg_rating": NaN}',
              "trailing": '{"title": "a"} trailing', "array": '[{"title": "a"}]', "empty": "",
              "null": "null", "truncated": '{"title": "a"', "comma": '{"title": "a",}',
              "leading_zero": '{"title": 01}', "bare_name": '{title: "a"}',
              "two_objects": '{"title": "a"}{"title": "b"}', "nested": '{"title": "c", "tags": ["]", {"x": 1}]}'}
    df = spark.createDataFrame([(k, b, None) for k, b in bodies.items()], BOOK_DOCUMENTS)
    valid = {r.id for r in ops.import_documents(df).collect()}
    assert valid == {"ok", "padded", "escaped", "nested"}
    assert {r.doc_key for r in ops.unparseable_documents(df).collect()} == set(bodies) - valid
