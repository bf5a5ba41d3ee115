"""Named jobs.  Each takes ``(spark, root, **params)``, reads the tables under
``root`` with their declared schemas, and returns a lazy DataFrame.

Some jobs have a statement of their result in SQL beside them (``<job>.sql``):
an independent statement of the same result over tables registered as views
under their own names, used by the test-suite to check the DataFrame plan.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(job: str) -> str:
    """The SQL statement stating what ``job`` returns (default parameters)."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text()


def sql_statement_jobs() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
