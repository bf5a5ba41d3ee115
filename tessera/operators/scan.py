"""Segmented scans that stay balanced when one key holds a large share of the rows.

A window partitioned by the key alone would put a hot key's rows into a single
task.  Here a key is also cut into chunks of the ordering column (for a
request counter, a chunk holds at most ``chunk_width`` rows), the scan runs per
(key, chunk), and each chunk receives a carry from the chunks before it via a
small per-chunk summary.  This is the two-level parallel prefix scan.

The "last value before" scans cut only keys with many rows, as the summary of a
key with few rows would be as large as the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20
#: Where only long keys are cut, narrow chunks cost little and keep a hot key's tasks small.
LONG_KEY_CHUNK = 1 << 18


def _chunked(df: DataFrame, order: str, chunk_width: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_width)))


def with_chunks(df: DataFrame, key: str, order: str, chunk_width: int = LONG_KEY_CHUNK) -> DataFrame:
    """Add the column ``_chunk``: a row's chunk of ``order`` if its key is long, else NULL.

    A key is long when it has more than a quarter of ``chunk_width`` rows.  By default that is at most
    one key for every 65,536 rows, so the broadcast list of them is tiny beside the table.
    """
    widths = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > chunk_width // 4)
              .select(key, F.lit(chunk_width).alias("_width")))
    return df.join(F.broadcast(widths), key, "left").select(
        *df.columns, F.floor(F.col(order) / F.col("_width")).alias("_chunk"))


def last_values_before(df: DataFrame, key: str, order: str, values: dict[str, str],
                       chunk_width: int = LONG_KEY_CHUNK) -> DataFrame:
    """For each ``value: out`` pair add ``out``: the last non-NULL ``value`` among earlier rows
    (smaller ``order``) of the same key.

    ``order`` must be an integer column that is unique within a key.  Several scans of the same rows share
    one shuffle and one sort if the rows come from :func:`with_chunks`; ``_chunk`` is then kept.
    """
    chunked = df if "_chunk" in df.columns else with_chunks(df, key, order, chunk_width)
    local_w = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carry_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.select("*", *[F.last(v, ignorenulls=True).over(local_w).alias(f"_local_{v}") for v in values])
    summary = chunked.where(F.col("_chunk").isNotNull()).groupBy(key, "_chunk").agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), F.col(order))).alias(f"_last_{v}") for v in values])
    carry = summary.select(
        key, "_chunk", *[F.last(f"_last_{v}", ignorenulls=True).over(carry_w).alias(f"_carry_{v}") for v in values])
    return local.join(carry, [key, "_chunk"], "left").select(
        *df.columns, *[F.coalesce(f"_local_{v}", f"_carry_{v}").alias(out) for v, out in values.items()])


def last_value_before(df: DataFrame, key: str, order: str, value: str, out: str,
                      chunk_width: int = LONG_KEY_CHUNK) -> DataFrame:
    """:func:`last_values_before` for a single column."""
    return last_values_before(df, key, order, {value: out}, chunk_width)


def next_order(df: DataFrame, key: str, order: str, out: str, chunk_width: int = LONG_KEY_CHUNK) -> DataFrame:
    """Add ``out``: the key's next greater ``order``, NULL in its last row.  Shuffles as :func:`last_values_before`."""
    chunked = df if "_chunk" in df.columns else with_chunks(df, key, order, chunk_width)
    local = chunked.withColumn("_next", F.lead(order).over(Window.partitionBy(key, "_chunk").orderBy(order)))
    firsts = chunked.where(F.col("_chunk").isNotNull()).groupBy(key, "_chunk").agg(F.min(order).alias("_first"))
    carry = firsts.select(key, "_chunk", F.lead("_first").over(Window.partitionBy(key).orderBy("_chunk")).alias("_carry"))
    return local.join(carry, [key, "_chunk"], "left").select(*df.columns, F.coalesce("_next", "_carry").alias(out))


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str,
                chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the sum of the key's non-NULL ``value`` up to and including the row, NULL before the first.

    ``order`` must be an integer column that is unique within a key.
    """
    chunked = _chunked(df, order, chunk_width)
    local_w = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    carry_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local", F.sum(value).over(local_w))
    carry = chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_sum")).select(
        key, "_chunk", F.sum("_sum").over(carry_w).alias("_carry"))
    total = F.coalesce(F.col("_local") + F.col("_carry"), "_local", "_carry")
    return local.join(carry, [key, "_chunk"], "left").select(*df.columns, total.alias(out))
