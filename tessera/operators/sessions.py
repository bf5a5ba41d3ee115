"""Working sessions: requests of one editor with less than a given gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_COLUMNS = ["submitted_by", "session_start", "session_end", "n_requests", "book_ids"]


def session_parts(changes: DataFrame, gap_hours: float) -> DataFrame:
    """Pieces of sessions, one per editor and stretch of ``gap_hours`` of the clock.

    Requests within one such stretch lie less than the gap apart, so each
    piece belongs to one session.  The pieces add up map-side: a busy
    editor's requests never meet in one task.
    """
    stretch = F.floor(F.unix_micros("submitted_at") / F.lit(int(gap_hours * 3_600_000_000)))
    return changes.groupBy("submitted_by", stretch.alias("stretch")).agg(
        F.min("submitted_at").alias("session_start"), F.max("submitted_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"), F.collect_set("id").alias("book_ids")).select(*SESSION_COLUMNS)


def join_sessions(parts: DataFrame, gap_hours: float) -> DataFrame:
    """Sessions and pieces of sessions joined wherever less than ``gap_hours`` lie between them."""
    in_order = Window.partitionBy("submitted_by").orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(last_end)
    begins = F.when(pause < int(gap_hours * 3_600_000_000), 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(in_order))
    return numbered.groupBy("submitted_by", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_requests").alias("n_requests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("book_ids")))).alias("book_ids")).select(*SESSION_COLUMNS)


def editing_sessions(changes: DataFrame, gap_hours: float = 24) -> DataFrame:
    """Every editor's sessions, with the distinct books they touched."""
    return join_sessions(session_parts(changes, gap_hours), gap_hours)


def update_sessions(sessions: DataFrame, changes: DataFrame, gap_hours: float = 24) -> DataFrame:
    """What new requests change: the sessions they touch or create, and those that went into an earlier one.

    A session that is no more comes as its editor and start with NULL ``n_requests``.
    """
    parts = session_parts(changes, gap_hours)
    gap = F.expr(f"interval {int(gap_hours * 3600)} seconds")
    near = (F.col("s.submitted_by") == F.col("p.submitted_by")) & (F.col("s.session_start") < F.col("p.session_end") + gap) \
        & (F.col("s.session_end") > F.col("p.session_start") - gap)
    touched = sessions.alias("s").join(parts.alias("p"), near, "left_semi")
    joined = join_sessions(touched.unionByName(parts), gap_hours)
    gone = touched.select("submitted_by", "session_start").join(joined, ["submitted_by", "session_start"], "left_anti")
    return joined.unionByName(gone, allowMissingColumns=True)
