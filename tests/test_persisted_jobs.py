"""Persisted catalog and flight jobs: new folders, untouched inputs, side tables and resume."""

import math

from pyspark.sql import functions as F

from tessera.operators import catalog as ops
from tessera.plans import catalog as jobs
from tessera.plans.flights import run_ingest_validate
from tessera.sources.tables import read_table, table_path
from tessera.schemas import BOOK_COLUMNS


def canon(rows):
    return sorted((tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows), key=repr)


def test_run_change_writes_new_folder_and_keeps_input(spark, sf001, scratch):
    books_path = f"{scratch}/books0"
    read_table(spark, sf001, "books").write.parquet(books_path)
    before = canon(spark.read.parquet(books_path).collect())
    out = jobs.run_change(spark, "patch", books_path, table_path(sf001, "book_changes"), f"{scratch}/p1")
    expected = ops.patch(read_table(spark, sf001, "books"), read_table(spark, sf001, "book_changes"))
    assert canon(out.select(*BOOK_COLUMNS).collect()) == canon(expected.collect())
    assert canon(spark.read.parquet(books_path).collect()) == before
    assert spark.read.parquet(f"{scratch}/p1/rejected").count() > 0
    rated = jobs.run_change(spark, "rate", books_path, table_path(sf001, "book_votes"), f"{scratch}/r1")
    assert rated.count() == len(before)
    assert spark.read.parquet(f"{scratch}/r1/invalid_votes").count() > 0


def test_apply_changes_resumes_to_the_uninterrupted_result(spark, sf001, scratch):
    args = (table_path(sf001, "books"), table_path(sf001, "book_changes"), table_path(sf001, "book_votes"))
    whole = jobs.run_apply_changes(spark, *args, f"{scratch}/one", steps=1)
    expected = canon(whole.collect())
    assert expected == canon(jobs.catalog_apply_changes(spark, sf001).collect())
    # a run cut into four steps, "stopped" after its first step by re-running on the same store
    stepped = jobs.run_apply_changes(spark, *args, f"{scratch}/four", steps=4)
    assert canon(stepped.collect()) == expected
    again = jobs.run_apply_changes(spark, *args, f"{scratch}/four", steps=4)
    assert canon(again.collect()) == expected
    from tessera.sources.files import list_folders
    steps = list_folders(spark, f"{scratch}/four/steps")
    assert len(steps) >= 3
    rejected = spark.read.parquet(*[f"{scratch}/four/steps/{s}/rejected" for s in steps]).count()
    assert rejected == ops.rejected_in_sequence(read_table(spark, sf001, "books"),
                                                read_table(spark, sf001, "book_changes")).count()


def test_apply_changes_resume_after_partial_store(spark, sf001, scratch):
    args = (table_path(sf001, "books"), table_path(sf001, "book_changes"), table_path(sf001, "book_votes"))
    store = f"{scratch}/partial"
    # a first run that only got through the requests up to the median seq
    changes = read_table(spark, sf001, "book_changes")
    votes = read_table(spark, sf001, "book_votes")
    cut = changes.select("seq").unionByName(votes.select("seq")).agg(F.percentile_approx("seq", 0.5)).first()[0]
    changes.where(F.col("seq") <= cut).write.parquet(f"{scratch}/c_early")
    votes.where(F.col("seq") <= cut).write.parquet(f"{scratch}/v_early")
    jobs.run_apply_changes(spark, args[0], f"{scratch}/c_early", f"{scratch}/v_early", store)
    final = jobs.run_apply_changes(spark, *args, store)
    expected = canon(jobs.catalog_apply_changes(spark, sf001).collect())
    assert canon(final.collect()) == expected


def test_document_import_and_validate_jobs(spark, sf001, scratch):
    books = jobs.run_document_import(spark, table_path(sf001, "book_documents"), f"{scratch}/docs")
    assert books.count() == jobs.catalog_document_import(spark, sf001).count()
    assert spark.read.parquet(f"{scratch}/docs/quarantine").count() > 0
    q = jobs.run_books_validate(spark, table_path(sf001, "books"), f"{scratch}/val")
    assert q.count() == jobs.catalog_books_validate(spark, sf001).count()


def test_ingest_validate_job(spark, sf001, scratch):
    clean = run_ingest_validate(spark, table_path(sf001, "flights"), f"{scratch}/fl")
    quarantine = spark.read.parquet(f"{scratch}/fl/quarantine")
    total = read_table(spark, sf001, "flights").count()
    assert quarantine.count() > 0 and clean.count() + quarantine.count() < total


def test_bank_validate_job_writes_problems_and_clean_tables(spark, sf001, scratch):
    from decimal import Decimal as D
    from tessera.plans.bank import BANK_TABLES, run_bank_tables_validate
    from tessera.schemas import TABLES
    root = f"{scratch}/bank"
    for name in BANK_TABLES:
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    # made-up dirty rows added to the copy: a repeated account key and a dangling owner
    spark.createDataFrame([(7000000, "SAV", D("1.00"), 1)], TABLES["bank_account"]) \
        .write.mode("append").parquet(f"{root}/bank_account.parquet")
    spark.createDataFrame([(999999999, 7000000)], TABLES["bank_owns"]) \
        .write.mode("append").parquet(f"{root}/bank_owns.parquet")
    problems = {tuple(r) for r in run_bank_tables_validate(spark, root, f"{scratch}/out").collect()}
    assert ("bank_account", "7000000", "duplicate_key") in problems
    assert ("bank_owns", "999999999:7000000", "missing_customer") in problems
    clean_accounts = spark.read.parquet(f"{scratch}/out/bank_account")
    assert clean_accounts.where(F.col("acc_number") == 7000000).count() == 0
    assert clean_accounts.count() == read_table(spark, sf001, "bank_account").count() - 1
    clean_owns = spark.read.parquet(f"{scratch}/out/bank_owns")
    assert clean_owns.where(F.col("customer_id") == 999999999).count() == 0


def test_json_lines_export_import(spark, scratch):
    import os
    folder = f"{scratch}/export"
    os.makedirs(folder)
    # made-up export lines: store ids in both forms, a broken record and one without a key
    lines = ['{"_id": {"$oid": "64b0c0ffee0000000000aaaa"}, "title": "One", "avg_rating": "4.0"}',
             '{"_id": "plain-key", "title": "Two", "author": null, "avg_rating": 3}',
             '{"_id": "broken", "title": "Thr',
             '{"title": "no key"}']
    with open(f"{folder}/part-0.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    books = jobs.run_json_lines_import(spark, folder, f"{scratch}/imported")
    got = {r.id: (r.title, r.author, r.avg_rating) for r in books.collect()}
    assert got == {"64b0c0ffee0000000000aaaa": ("One", None, 4.0), "plain-key": ("Two", None, 3.0)}
    assert spark.read.parquet(f"{scratch}/imported/quarantine").count() == 2


def test_apply_changes_ignores_an_uncommitted_high_water_attempt(spark, sf001, scratch):
    import os
    store = f"{scratch}/store"
    # an attempt that stopped before committing: a folder without the _SUCCESS marker
    os.makedirs(f"{store}/high_water-deadbeef0000")
    args = (table_path(sf001, "books"), table_path(sf001, "book_changes"), table_path(sf001, "book_votes"))
    got = jobs.run_apply_changes(spark, *args, store)
    assert canon(got.collect()) == canon(jobs.catalog_apply_changes(spark, sf001).collect())
