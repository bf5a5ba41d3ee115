"""Streaming versions of the incremental jobs.

Each ``start_*`` function starts a query that reads arriving Parquet files
with the table's declared schema, keeps its state in ``checkpoint`` (so a
restarted query neither skips nor re-reads a file), and writes results to
``out``.  Totals, counts and "latest vote" are streaming aggregations with
map-side partial merging; no event-time window is needed because every
result is over all rows ever received, and late rows simply fold in.

The functions named like the jobs (``bank_account_totals_stream`` ...) run the
stream over the tables under ``root`` until every file present has been
processed, and return the final output table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import money_sum, vote_number
from tessera.operators.catalog import apply_requests, high_water_value
from tessera.operators.flights import exact_distinct, invalid_rows, is_valid_row
from tessera.operators.sessions import SESSION_COLUMNS, editing_sessions, update_sessions
from tessera.schemas import BOOK_CHANGES, BOOK_VOTES, BANK_TRANSACTIONS, FLIGHTS
from tessera.session import work_dir, require_checkpoint_dir
from tessera.sources.tables import read_table, table_path
from tessera.sources.files import list_folders, path_exists
from tessera.streaming.sinks import changelog_writer, committed_batches, compact, read_batches, read_current, write_batch


def stream_files(spark: SparkSession, schema, source: str, max_files: int | None = None) -> DataFrame:
    """Arriving Parquet files under ``source`` (a folder or a glob) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


COMPACT_EVERY = 50


def _start(df: DataFrame, out: str, checkpoint: str, available_now: bool, mode: str = "update",
           writer=None, keys=None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets its shuffle/state partition count.

    A stream's state partitioning is fixed by ``spark.sql.shuffle.partitions``
    as the query starts (and kept in its checkpoint afterwards), so the
    setting is applied only around ``start()`` and the session's value is
    restored at once.
    """
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(writer or changelog_writer(out, keys, COMPACT_EVERY)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if state_partitions is None:
        return w.start()
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


# ---------------------------------------------------------------------------
# Queries


def account_totals(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("acc_number").agg(
        F.count(F.lit(1)).alias("n_transactions"), money_sum("amount").alias("tot_amount"))


def monthly_departures_counts(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("cancelled") == 0)
            .groupBy("origincityname", "month").agg(F.count(F.lit(1)).alias("n_flights")))


def delay_sums(flights: DataFrame) -> DataFrame:
    return (flights.where(F.col("depdelay").isNotNull()).groupBy("origincityname")
            .agg(F.count(F.lit(1)).alias("n_delays"), F.sum("depdelay").alias("sum_delay")))


def latest_valid_votes(votes: DataFrame) -> DataFrame:
    """Latest valid vote per book id.

    Unknown ids are filtered when the result is read, not in the stream:
    adaptive execution is off in streaming, so a stream-static join could not
    split a book that receives a large share of the votes, while this
    aggregation merges each micro-batch map-side.
    """
    valid = votes.select("seq", "id", vote_number("rating").alias("value")) \
        .where(F.col("value").isNotNull())
    return valid.groupBy("id").agg(F.max_by(F.struct("value", "seq"), "seq").alias("l")) \
        .select("id", F.col("l.value").alias("avg_rating"), F.col("l.seq").alias("seq"))


def start_account_totals(spark, source, out, checkpoint, available_now=True, max_files=None,
                         state_partitions=None):
    tx = stream_files(spark, BANK_TRANSACTIONS, source, max_files)
    return _start(account_totals(tx), out, checkpoint, available_now, keys=["acc_number"],
                  state_partitions=state_partitions)


def start_monthly_departures(spark, source, out, checkpoint, available_now=True, max_files=None,
                             state_partitions=None):
    fl = stream_files(spark, FLIGHTS, source, max_files)
    return _start(monthly_departures_counts(fl), out, checkpoint, available_now,
                  keys=["origincityname", "month"], state_partitions=state_partitions)


def start_avg_delay(spark, source, out, checkpoint, available_now=True, max_files=None,
                    state_partitions=None):
    fl = stream_files(spark, FLIGHTS, source, max_files)
    return _start(delay_sums(fl), out, checkpoint, available_now, keys=["origincityname"],
                  state_partitions=state_partitions)


def start_rate(spark, source, out, checkpoint, available_now=True, max_files=None,
               state_partitions=None):
    votes = stream_files(spark, BOOK_VOTES, source, max_files)
    return _start(latest_valid_votes(votes), out, checkpoint, available_now, keys=["id"],
                  state_partitions=state_partitions)


def read_account_totals(spark, out):
    return read_current(spark, out, ["acc_number"])


def read_monthly_departures(spark, out):
    return read_current(spark, out, ["origincityname", "month"])


def read_avg_delay(spark, out):
    cur = read_current(spark, out, ["origincityname"])
    return cur.select("origincityname", "n_delays", (F.col("sum_delay") / F.col("n_delays")).alias("avg_delay"))


def read_rates(spark, out, books: DataFrame):
    """Current latest valid vote of every book in ``books`` that has one."""
    return read_current(spark, out, ["id"]).join(books.select("id"), "id", "left_semi")


# ---------------------------------------------------------------------------
# Catalog requests: ordered by seq although they arrive in any order


LOG_SCHEMA = T.StructType([BOOK_CHANGES["seq"], BOOK_CHANGES["op"], BOOK_CHANGES["id"],
                           BOOK_CHANGES["fields"], T.StructField("rating", T.StringType(), True)])


def request_log_rows(changes: DataFrame, votes: DataFrame) -> DataFrame:
    """Changes and votes in one row shape, as stored in the request log."""
    fields_type = BOOK_CHANGES["fields"].dataType
    ch = changes.select("seq", "op", "id", "fields", F.lit(None).cast("string").alias("rating"))
    vt = votes.select("seq", F.lit("vote").alias("op"), "id", F.lit(None).cast(fields_type).alias("fields"),
                      "rating")
    return ch.unionByName(vt)


def snapshot_folder(out: str, batch_id: int) -> str:
    return f"{out}/snapshots/{batch_id:012d}-{uuid.uuid4().hex[:12]}"


def _committed_snapshots(spark: SparkSession, out: str) -> list[str]:
    """Published snapshot folders, oldest first (published once ``books/_SUCCESS`` exists)."""
    parent = f"{out}/snapshots"
    return [f"{parent}/{name}" for name in list_folders(spark, parent)
            if path_exists(spark, f"{parent}/{name}/books/_SUCCESS")]


def current_snapshot(spark: SparkSession, out: str) -> str | None:
    """The books table of the newest published snapshot."""
    done = _committed_snapshots(spark, out)
    return f"{done[-1]}/books" if done else None


def _request_targets(requests: DataFrame, mark: int) -> DataFrame:
    """Requests with ``_target``: the book id each one acts on (new books get ``mark + seq``)."""
    new_book = (F.col("op") == "insert") | ((F.col("op") == "upsert") & F.col("id").isNull())
    return requests.withColumn("_target", F.when(new_book, F.lit(mark) + F.col("seq")).otherwise(F.col("id")))


LOG_BUCKETS = 64


def _log_bucket() -> F.Column:
    """Log partition of a request: a hash bucket of its book id; -1 for requests that create
    a book under a generated id (their id depends on the high-water mark)."""
    new_book = (F.col("op") == "insert") | ((F.col("op") == "upsert") & F.col("id").isNull())
    return F.when(new_book | F.col("id").isNull(), F.lit(-1)).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(LOG_BUCKETS))).cast("int")


def _log_rows(spark: SparkSession, log_dir: str, buckets: list[int] | None = None,
              batch_ids: list[int] | None = None) -> DataFrame | None:
    """Committed request-log rows, read only from the wanted bucket folders (all when None)."""
    wanted = None if buckets is None else {f"bucket={b}" for b in buckets}
    paths = []
    for batch_id, root in sorted(committed_batches(spark, log_dir).items()):
        if batch_ids is not None and batch_id not in batch_ids:
            continue
        paths += [f"{root}/{name}" for name in list_folders(spark, root)
                  if name.startswith("bucket=") and (wanted is None or name in wanted)]
    if not paths:
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(*paths)


def log_requests(batch: DataFrame, out: str, batch_id: int) -> None:
    """Append one micro-batch of requests to the log under ``out``, bucketed by book id, once."""
    write_batch(batch.withColumn("bucket", _log_bucket()), f"{out}/log", batch_id, partition_by="bucket")


def changes_publisher(spark: SparkSession, books_path: str, out: str):
    """``foreachBatch`` function: log the batch's requests, then publish a new books snapshot.

    The request log is partitioned by a hash bucket of the book id.  A
    replayed batch is logged only if no earlier attempt committed, and is not
    published twice.  Requests act per book, so while the id high-water mark
    ``M`` is unchanged only the books touched by the batch are rebuilt -- from
    the starting table and the logged requests for those books (read from
    their buckets only, plus the bucket of id-less creations), in ``seq``
    order, so late requests take their place in the sequence -- and the rest
    of the previous snapshot is carried over.  ``M`` itself is kept with each
    snapshot and raised by the batch's largest id; a batch that raises it
    renumbers every inserted book, so it rebuilds the whole table.  Every
    snapshot equals the batch job over the requests received so far, and each
    one is a new folder: readers of older snapshots are undisturbed.
    """
    log_dir = f"{out}/log"

    def split(log: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        if log is None:
            log = spark.createDataFrame([], LOG_SCHEMA)
        changes = log.where(F.col("op") != "vote").drop("rating")
        votes = log.where(F.col("op") == "vote").select("seq", "id", "rating")
        return changes, votes

    def publish(batch: DataFrame, batch_id: int) -> None:
        log_requests(batch, out, batch_id)
        done = _committed_snapshots(spark, out)
        if any(p.rsplit("/", 1)[1].startswith(f"{batch_id:012d}-") for p in done):
            return
        books = spark.read.parquet(books_path)
        logged = _log_rows(spark, log_dir, batch_ids=[batch_id])
        if logged is None:
            logged = spark.createDataFrame([], LOG_SCHEMA)
        previous = done[-1] if done else None
        if previous is not None:
            before = spark.read.parquet(f"{previous}/high_water").first()["m"]
            top = logged.where(F.col("op") != "vote").agg(F.max("id")).first()[0]
            mark = max(before, top if top is not None else before)
        else:
            before = None
            mark = high_water_value(books, split(_log_rows(spark, log_dir))[0])
        folder = snapshot_folder(out, batch_id)
        if previous is not None and mark == before:
            touched = _request_targets(logged, mark).select(F.col("_target").alias("id")) \
                .where(F.col("id").isNotNull()).distinct()
            buckets = [r[0] for r in touched.select(
                F.pmod(F.xxhash64("id"), F.lit(LOG_BUCKETS)).cast("int")).distinct().collect()]
            changes, votes = split(_log_rows(spark, log_dir, buckets + [-1]))
            sub_changes = _request_targets(changes, mark).join(
                touched.withColumnRenamed("id", "_target"), "_target", "left_semi").drop("_target")
            rebuilt = apply_requests(books.join(touched, "id", "left_semi"), sub_changes,
                                     votes.join(touched, "id", "left_semi"), mark)
            new = spark.read.parquet(f"{previous}/books").join(touched, "id", "left_anti") \
                .unionByName(rebuilt)
        else:
            changes, votes = split(_log_rows(spark, log_dir))
            new = apply_requests(books, changes, votes, mark)
        spark.createDataFrame([(mark,)], "m long").write.parquet(f"{folder}/high_water")
        new.write.mode("errorifexists").parquet(f"{folder}/books")
    return publish


def start_changes(spark, books_path, changes_source, votes_source, out, checkpoint,
                  available_now=True, max_files=None) -> StreamingQuery:
    changes = stream_files(spark, BOOK_CHANGES, changes_source, max_files)
    votes = stream_files(spark, BOOK_VOTES, votes_source, max_files)
    events = request_log_rows(changes, votes)
    return _start(events, out, checkpoint, available_now, mode="append",
                  writer=changes_publisher(spark, books_path, out))


# ---------------------------------------------------------------------------
# The clean flight feed


def start_clean_feed(spark, source, out, checkpoint, available_now=True, max_files=None,
                     state_partitions=None) -> StreamingQuery:
    """Write every valid row of the feed once to ``out/clean`` and every other row once to ``out/quarantine``.

    A repeat may arrive at any time after the first copy, so every row seen is
    remembered and no watermark drops late rows.  On a long-running feed, let the
    session keep its state on disk
    (``spark.sql.streaming.stateStore.providerClass`` naming Spark's RocksDB provider).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(invalid_rows(batch), f"{out}/quarantine", batch_id)
        write_batch(batch.where(is_valid_row()), f"{out}/clean", batch_id)
        batch.unpersist()

    feed = stream_files(spark, FLIGHTS, source, max_files)
    return _start(exact_distinct(feed), out, checkpoint, available_now, mode="append", writer=write,
                  state_partitions=state_partitions)


def read_clean_feed(spark, out, table="clean"):
    """All rows written so far to ``clean`` or ``quarantine``."""
    rows = read_batches(spark, f"{out}/{table}")
    return spark.createDataFrame([], FLIGHTS) if rows is None else rows.select(*FLIGHTS.names)


# ---------------------------------------------------------------------------
# Editing sessions


def start_editing_sessions(spark, source, out, checkpoint, gap_hours=24, available_now=True,
                           max_files=None) -> StreamingQuery:
    """Keep every editor's sessions current in ``out`` while requests arrive in any order.

    Each micro-batch joins its requests with the stored sessions they are near
    to and writes only what changed.  Two sessions that a late request
    joins become one; the later of them is marked as gone.
    """
    keys = ["submitted_by", "session_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        sessions = read_editing_sessions(batch.sparkSession, out, before=batch_id)
        write_batch(update_sessions(sessions, batch, gap_hours), out, batch_id)
        if batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            compact(batch.sparkSession, out, keys, batch_id)

    return _start(stream_files(spark, BOOK_CHANGES, source, max_files), out, checkpoint, available_now, mode="append", writer=write)


def read_editing_sessions(spark, out, before=None):
    """The sessions as of the last batch, or as they were before batch ``before``."""
    if not any(before is None or b < before for b in committed_batches(spark, out)):
        return editing_sessions(spark.createDataFrame([], BOOK_CHANGES))
    current = read_current(spark, out, ["submitted_by", "session_start"], upto=None if before is None else before - 1)
    return current.where("n_requests is not null").select(*SESSION_COLUMNS)


# ---------------------------------------------------------------------------
# Run to completion over the tables under ``root``


def _glob(root: str, name: str) -> str:
    return table_path(root, name) + "*"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def bank_account_totals_stream(spark, root):
    base = work_dir(spark, "account-totals")
    _run(start_account_totals(spark, _glob(root, "bank_transactions"), f"{base}/out", f"{base}/ckpt"))
    return read_account_totals(spark, f"{base}/out")


def flights_monthly_departures_stream(spark, root):
    base = work_dir(spark, "monthly-departures")
    _run(start_monthly_departures(spark, _glob(root, "flights"), f"{base}/out", f"{base}/ckpt"))
    return read_monthly_departures(spark, f"{base}/out")


def flights_avg_delay_stream(spark, root):
    base = work_dir(spark, "avg-delay")
    _run(start_avg_delay(spark, _glob(root, "flights"), f"{base}/out", f"{base}/ckpt"))
    return read_avg_delay(spark, f"{base}/out")


def catalog_rate_stream(spark, root):
    base = work_dir(spark, "rate")
    _run(start_rate(spark, _glob(root, "book_votes"), f"{base}/out", f"{base}/ckpt"))
    return read_rates(spark, f"{base}/out", read_table(spark, root, "books"))


def catalog_changes_stream(spark, root):
    require_checkpoint_dir(spark)
    base = work_dir(spark, "changes")
    _run(start_changes(spark, table_path(root, "books"), _glob(root, "book_changes"),
                       _glob(root, "book_votes"), f"{base}/out", f"{base}/ckpt"))
    snap = current_snapshot(spark, f"{base}/out")
    if snap is None:
        return read_table(spark, root, "books")
    return spark.read.parquet(snap)


def flights_clean_stream(spark, root):
    base = work_dir(spark, "clean-feed")
    _run(start_clean_feed(spark, _glob(root, "flights"), f"{base}/out", f"{base}/ckpt"))
    return read_clean_feed(spark, f"{base}/out")


def catalog_editing_sessions(spark, root, gap_hours=24):
    base = work_dir(spark, "editing-sessions")
    _run(start_editing_sessions(spark, _glob(root, "book_changes"), f"{base}/out", f"{base}/ckpt", gap_hours))
    return read_editing_sessions(spark, f"{base}/out")
