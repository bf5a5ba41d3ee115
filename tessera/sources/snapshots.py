"""Immutable table snapshots: every change batch writes a new folder.

Parquet folders cannot be updated in place, and overwriting the folder a job
is reading from deletes its input.  So a job never writes where it reads:
each result goes to a fresh folder, committed when Spark writes its
``_SUCCESS`` marker, and earlier snapshots stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import BOOKS, TABLES
from tessera.sources.files import list_folders, path_exists


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` to ``path``, which must not exist yet."""
    df.write.mode("errorifexists").parquet(path)
    return path


def committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def latest_committed(spark: SparkSession, parent: str, leaf: str = "") -> str | None:
    """Newest sub-folder of ``parent`` (by name) whose ``leaf`` table is committed."""
    for name in reversed(list_folders(spark, parent)):
        path = f"{parent}/{name}"
        if committed(spark, f"{path}/{leaf}" if leaf else path):
            return path
    return None


def empty_books(spark: SparkSession) -> DataFrame:
    """The typed, empty books table a new catalog starts from."""
    return spark.createDataFrame([], BOOKS)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Any declared table, typed and empty (for example ``ratings`` in a new catalog)."""
    return spark.createDataFrame([], TABLES[name])
