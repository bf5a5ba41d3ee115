"""Documents moved into the catalog, against results written out by hand and a plain loop."""

import json

from conftest import canon
from tessera.operators.catalog import import_documents
from tessera.operators.catalog_migration import Migration
from tessera.plans import catalog
from tessera.schemas import BOOK_COLUMNS
from tessera.sources.tables import read_table
from test_catalog_reports import books_of


def documents_of(spark, bodies):
    return spark.createDataFrame([(key, body if isinstance(body, str) else json.dumps(body)) for key, body in bodies.items()],
                                 "doc_key string, body string").selectExpr("*", "timestamp'2020-01-01' as exported_at")


def test_gaps_are_filled_and_missing_books_added(spark):
    books = books_of(spark, {"id": 9, "title": "Dune", "author": "Herbert", "ratings_1": 3},
                     {"id": 4, "title": "dune ", "author": "HERBERT", "description": "kept"}, {"id": 5, "title": "Emma"})
    documents = documents_of(spark, {
        "a": {"title": " DUNE", "author": "herbert", "description": "late", "imageUrl": None},
        "b": {"title": "Dune", "author": "Herbert", "imageUrl": "b.png", "avg_rating": 4},
        "c": {"title": "Emma"}, "d": {"title": "Ulysses", "author": "Joyce"}, "e": {"title": "Emma"},
        "f": {"title": "ulysses", "author": "Joyce", "description": "long"}, "g": "{broken"})
    migration = Migration(books, documents)
    found = {r.id: r for r in migration.new_books().collect()}
    assert sorted(found) == [4, 5, 9, 10, 11, 12]
    assert (found[4].title, found[4].description, found[4].image_url, found[4].avg_rating) == ("dune ", "kept", "b.png", 4.0)
    assert found[9].image_url is None and found[9].ratings_1 == 3
    assert [(found[i].title, found[i].description) for i in (10, 11, 12)] == [("Emma", None), ("Ulysses", "long"), ("Emma", None)]
    assert canon(migration.document_ids().collect()) == [("a", 4), ("b", 4), ("c", 10), ("d", 11), ("e", 12), ("f", 11)]
    assert Migration(books.limit(0), documents.limit(0)).new_books().columns == BOOK_COLUMNS


def test_given_tables_equal_a_plain_loop_and_a_second_run_adds_little(spark, sf001, scratch):
    books = [r.asDict() for r in read_table(spark, sf001, "books").collect()]
    documents = read_table(spark, sf001, "book_documents")
    before = canon(read_table(spark, sf001, "books").select(*BOOK_COLUMNS).collect())
    key = lambda r: (r["title"] or "").strip().lower() and (r["author"] or "").strip().lower() and (
        r["title"].strip().lower(), r["author"].strip().lower())
    places = {}
    for row in sorted(books, key=lambda r: r["id"]):
        if key(row):
            places.setdefault(key(row), row)
    top, apart = max(r["id"] for r in books), 0
    for record in sorted((r.asDict() for r in import_documents(documents).collect()), key=lambda r: r["id"]):
        row = places.get(key(record)) if key(record) else None
        if row is None:
            top += 1
            row = {**dict.fromkeys(BOOK_COLUMNS), "id": top}
            books.append(row)
            if key(record):
                places[key(record)] = row
            else:
                apart += 1
        for c, value in record.items():
            if row[c] is None:
                row[c] = value
    result = catalog.run_migrate_documents(spark, sf001, f"{scratch}/moved")
    assert canon(result.select(*BOOK_COLUMNS).collect()) == canon([[r[c] for c in BOOK_COLUMNS] for r in books])
    assert canon(read_table(spark, sf001, "books").select(*BOOK_COLUMNS).collect()) == before
    assert Migration(result, documents).new_books().count() == len(books) + apart
    assert spark.read.parquet(f"{scratch}/moved/quarantine").count() > 0
