"""Document-store exports as JSON lines: one schemaless record per line.

Each line becomes a ``book_documents`` row: ``doc_key`` is the record's store
key (``_id``, either a plain value or an ``{"$oid": ...}`` object), ``body`` is
the line itself, and ``exported_at`` is the export file's modification time,
read from Spark's file metadata.  Lines without a readable key keep a NULL key
so the import can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_lines_export(spark: SparkSession, path: str, key_field: str = "_id") -> DataFrame:
    lines = spark.read.text(path).select("value", "_metadata.file_modification_time")
    key = F.coalesce(F.get_json_object("value", f"$.{key_field}.$oid"),
                     F.get_json_object("value", f"$.{key_field}"))
    return lines.select(key.alias("doc_key"), F.col("value").alias("body"),
                        F.col("file_modification_time").alias("exported_at"))
