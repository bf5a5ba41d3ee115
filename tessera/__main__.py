"""Command line: run one named job over the tables in a folder.

    python -m tessera list
    python -m tessera show  <job> <tables-folder> [--rows N]
    python -m tessera write <job> <tables-folder> <output-folder>
    python -m tessera text  <flight-job> <flights.parquet> <output-folder> [--single-file]
    python -m tessera export <flights.parquet> <output-folder> [--single-file]
    python -m tessera apply-changes <books> <book_changes> <book_votes> <store> [--steps N]
    python -m tessera change <operation> <books> <requests> <output-folder>
    python -m tessera run   <persisted-job> <input> <output-folder>

``show`` prints the first rows, ``write`` saves the whole result as Parquet
into a new folder.  ``change`` applies one kind of request to the books table,
and ``run`` runs a job that saves several tables (a clean one and a quarantine,
say).  On a cluster, submit the same module with spark-submit;
the session's own settings (master, ``spark.checkpoint.dir``) are used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import bank, catalog, flights
from tessera.session import require_checkpoint_dir
from tessera.streaming import jobs as streams

JOB_MODULES = (bank, flights, catalog, streams)
PREFIXES = ("bank_", "flights_", "catalog_", "ratings_")

# Jobs that save their results themselves: (spark, input, output folder).
PERSISTED_JOBS = {
    "merge-duplicates": catalog.run_merge_duplicates,
    "migrate-documents": catalog.run_migrate_documents,
    "document-import": catalog.run_document_import,
    "json-lines-import": catalog.run_json_lines_import,
    "books-validate": catalog.run_books_validate,
    "flights-validate": flights.run_ingest_validate,
    "arrival-delay-model": flights.run_arrival_delay_model,
    "delay-summary": flights.run_delay_summary,
    "bank-validate": bank.run_bank_tables_validate,
}


def job_table() -> dict:
    jobs = {}
    for mod in JOB_MODULES:
        for name in dir(mod):
            if name.startswith(PREFIXES) and callable(getattr(mod, name)) and not name.endswith("_sql"):
                jobs[name] = getattr(mod, name)
    return jobs


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="tessera")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    s = sub.add_parser("show")
    s.add_argument("job")
    s.add_argument("root")
    s.add_argument("--rows", type=int, default=20)
    w = sub.add_parser("write")
    w.add_argument("job")
    w.add_argument("root")
    w.add_argument("out")
    t = sub.add_parser("text")
    t.add_argument("job", choices=sorted(flights.TEXT_JOBS))
    t.add_argument("input")
    t.add_argument("out")
    t.add_argument("--single-file", action="store_true")
    e = sub.add_parser("export")
    e.add_argument("input")
    e.add_argument("out")
    e.add_argument("--single-file", action="store_true")
    a = sub.add_parser("apply-changes")
    for arg in ("books", "changes", "votes", "store"):
        a.add_argument(arg)
    a.add_argument("--steps", type=int, default=1)
    c = sub.add_parser("change")
    c.add_argument("operation", choices=sorted([*catalog.CHANGE_OPS, "rate"]))
    for arg in ("books", "requests", "out"):
        c.add_argument(arg)
    r = sub.add_parser("run")
    r.add_argument("job", choices=sorted(PERSISTED_JOBS))
    r.add_argument("input")
    r.add_argument("out")
    args = p.parse_args(argv)

    jobs = job_table()
    if args.cmd == "list":
        print("\n".join(sorted(jobs)))
        return 0
    spark = SparkSession.builder.appName("tessera").getOrCreate()
    require_checkpoint_dir(spark)
    if args.cmd == "show":
        jobs[args.job](spark, args.root).show(args.rows, truncate=False)
    elif args.cmd == "write":
        jobs[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)
    elif args.cmd == "text":
        flights.run_text_job(spark, args.job, args.input, args.out, single_file=args.single_file)
    elif args.cmd == "export":
        flights.run_text_export(spark, args.input, args.out, single_file=args.single_file).show()
    elif args.cmd == "apply-changes":
        catalog.run_apply_changes(spark, args.books, args.changes, args.votes, args.store, args.steps)
    elif args.cmd == "change":
        catalog.run_change(spark, args.operation, args.books, args.requests, args.out)
    elif args.cmd == "run":
        PERSISTED_JOBS[args.job](spark, args.input, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
