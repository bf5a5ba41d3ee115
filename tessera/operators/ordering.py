"""Order-based operators that must not funnel a whole table through one task.

``global_positions`` numbers the rows of a total order without a global
window: rows are range-partitioned on the sort key, each partition is sorted
locally, and a partition's first position is the sum of the sizes of the
partitions before it (a table with one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import Materializer, require_checkpoint_dir


def global_positions(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None,
                     name: str = "position") -> DataFrame:
    """Add a 0-based ``name`` column giving each row's place in ``order``.

    ``order`` must be a total order (end it with a unique key).  The
    range-partitioned, locally sorted frame is written out with a row id
    before it is numbered, so the partition boundaries, the per-partition
    counts and the numbered rows all come from the same stored data.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_parts = Materializer(spark, "positions").save(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id()))
    with_part = sorted_parts.withColumn("_part", F.shiftright("_rid", 33))
    sizes = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")).collect()
    # one row per partition is collected and broadcast: bounded by the partition count, not by the data
    sizes.sort()
    before = accumulate((size["_n"] for size in sizes), initial=0)
    starts = spark.createDataFrame([(size["_part"], size["_first"], start) for size, start in zip(sizes, before)],
                                   "_part long, _first long, _start long")
    return (with_part.join(F.broadcast(starts), "_part")
            .withColumn(name, F.col("_start") + F.col("_rid") - F.col("_first"))
            .drop("_part", "_rid", "_first", "_start"))
