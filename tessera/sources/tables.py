"""Typed Parquet scans of the bank, flight and catalog tables.

Tables live as ``<root>/<name>.parquet`` (a file or a folder of part files).
Every scan passes the declared schema, so Spark never infers types and the
Parquet reader can still prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_parquet(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet path; with ``name``, apply that table's declared schema."""
    reader = spark.read
    if name is not None:
        reader = reader.schema(TABLES[name])
    return reader.parquet(path)


def register_views(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Expose tables as temporary views so SQL text can query them by name."""
    frames = {}
    for name in names:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
