"""Bulk transfer of a table between a relational database and the cluster.

Reads are split into ``num_partitions`` range queries on a numeric column, so
each executor pulls its own slice in parallel instead of one connection
pulling the whole table; writes go out in batches from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import BOOKS, BOOK_COLUMNS


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None,
              bounds: tuple[int, int] | None = None, quote: str = '"') -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into parallel range queries.

    ``bounds`` (lowest, highest) of the partition column are looked up with one
    small aggregate query when not given.  ``quote`` quotes the column name in
    the generated SQL (ANSI double quotes by default; a backtick for MySQL).
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        col = f"{quote}{partition_column}{quote}"
        q = f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).first()
        lo, hi = (row[0], row[1]) if row is not None else (None, None)
        if lo is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(lo), int(hi))
    return spark.read.jdbc(url, table, column=f"{quote}{partition_column}{quote}", lowerBound=bounds[0],
                           upperBound=bounds[1] + 1, numPartitions=num_partitions, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` to ``table`` from every partition in JDBC batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def books_from_jdbc(spark: SparkSession, url: str, table: str = "books", num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """The books table read from a database, cast to the catalog's declared types."""
    raw = read_jdbc(spark, url, table, "id", num_partitions, properties)
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                        for f in BOOKS.fields])


def books_to_jdbc(books: DataFrame, url: str, table: str = "books", mode: str = "append",
                  properties: dict | None = None) -> None:
    write_jdbc(books.select(*BOOK_COLUMNS), url, table, mode, properties)
