"""Idempotent micro-batch sinks for keyed results.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
values of the keys that changed.  :func:`write_batch` stores each batch in a
fresh folder ``<out>/b<batch id>-<attempt>``; a folder counts once Spark has
committed it (``_SUCCESS``).  A batch replayed after a failure is skipped if
an earlier attempt committed, and otherwise written again beside the broken
attempt, so nothing is ever deleted and nothing is counted twice.
:func:`read_current` reads the table as of the last batch: for every key, the
row of the highest batch that touched it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import list_folders, path_exists

_BATCH = re.compile(r"^b(\d{12})-[0-9a-f]+$")
_COMPACT = re.compile(r"^c(\d{12})-[0-9a-f]+$")


def committed_batches(spark: SparkSession, out: str) -> dict[int, str]:
    """Batch id -> the first committed folder holding it."""
    found: dict[int, str] = {}
    for name in list_folders(spark, out):
        m = _BATCH.match(name)
        if m and int(m.group(1)) not in found and path_exists(spark, f"{out}/{name}/_SUCCESS"):
            found[int(m.group(1))] = f"{out}/{name}"
    return found


def write_batch(batch: DataFrame, out: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch once; a replay of a committed batch writes nothing."""
    spark = batch.sparkSession
    if batch_id in committed_batches(spark, out):
        return
    writer = batch.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{out}/b{batch_id:012d}-{uuid.uuid4().hex[:12]}")


def latest_compaction(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """(batch id, folder) of the newest committed compaction, if any."""
    best = None
    for name in list_folders(spark, out):
        m = _COMPACT.match(name)
        if m and path_exists(spark, f"{out}/{name}/_SUCCESS"):
            if best is None or int(m.group(1)) > best[0]:
                best = (int(m.group(1)), f"{out}/{name}")
    return best


def read_batches(spark: SparkSession, out: str, after: int | None = None) -> DataFrame | None:
    """Committed batches with id > ``after`` (all if None), with their ``batch_id``."""
    paths = [p for b, p in sorted(committed_batches(spark, out).items()) if after is None or b > after]
    if not paths:
        return None
    return spark.read.parquet(*paths).withColumn(
        "batch_id", F.regexp_extract(F.input_file_name(), r"/b([0-9]{12})-", 1).cast("bigint"))


def changelog_writer(out: str, keys: Sequence[str] | None = None, compact_every: int = 0):
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    With ``keys`` and ``compact_every``, every ``compact_every``-th batch also
    folds the log into a compacted table, so reading the current table only
    reads the last compaction and the batches after it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)
        if keys and compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, out, keys, batch_id)
    return write


def compact(spark: SparkSession, out: str, keys: Sequence[str], through: int) -> None:
    """Write the table as of batch ``through`` to a new compaction folder (never in place)."""
    done = latest_compaction(spark, out)
    if done is not None and done[0] >= through:
        return
    current = read_current(spark, out, keys, upto=through)
    current.write.mode("errorifexists").parquet(f"{out}/c{through:012d}-{uuid.uuid4().hex[:12]}")


def read_current(spark: SparkSession, out: str, keys: Sequence[str], upto: int | None = None) -> DataFrame:
    """Latest row per key: the newest compaction plus every committed batch after it."""
    base = latest_compaction(spark, out)
    if base is not None and upto is not None and base[0] > upto:
        base = None
    log = read_batches(spark, out, after=base[0] if base else None)
    if log is not None and upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    if base is not None:
        snap = spark.read.parquet(base[1]).withColumn("batch_id", F.lit(base[0]).cast("bigint"))
        log = snap if log is None else snap.unionByName(log)
    if log is None:
        raise ValueError(f"no committed output under {out}")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
