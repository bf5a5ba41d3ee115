"""Text-line sink: one tab-separated line per row.

NULL fields are written as ``\\N`` (``concat_ws`` alone would silently drop
them and shift the remaining fields), so splitting a line on tabs gives the
row back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARKER = "\\N"


def text_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: the fields in column order joined by tabs."""
    fields: list[Column] = [
        F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARKER)) for c in df.columns
    ]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_text(df: DataFrame, path: str, single_file: bool = False, sort: bool = False) -> DataFrame:
    """Write ``df`` as text lines under ``path`` and return the lines written.

    ``single_file`` moves every line into one task for writing; use it only for
    results whose size is known to be small (a report, a top-k).  Large outputs keep
    one file per partition.
    """
    lines = text_lines(df)
    out = lines.repartition(1) if single_file else lines
    if sort:
        out = out.sortWithinPartitions("value")
    out.write.mode("errorifexists").text(path)
    return lines
