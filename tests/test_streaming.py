"""Streaming jobs: a run stopped and restarted over arriving files ends at the batch result."""

import math

from pyspark.sql import functions as F

from tessera.operators import catalog as cat_ops
from tessera.schemas import BOOK_CHANGES as BOOK_CHANGES_SCHEMA
from tessera.schemas import BOOK_VOTES as BOOK_VOTES_SCHEMA
from tessera.operators import flights as fl_ops
from tessera.sources.tables import read_table
from tessera.streaming import jobs


def canon(rows):
    out = []
    for r in rows:
        out.append(tuple(round(x, 6) if isinstance(x, float) and not math.isnan(x) else x for x in r))
    return sorted(out, key=repr)


def arrive(df, src, parts):
    """Write ``df`` into ``src`` as ``parts`` files per call, shuffled so rows arrive out of order."""
    df.orderBy(F.rand(7)).repartition(parts).write.mode("append").parquet(src)


def test_monthly_departures_restart(spark, sf001, scratch):
    flights = read_table(spark, sf001, "flights")
    first, second = flights.randomSplit([0.5, 0.5], seed=3)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(first, src, 3)
    jobs.start_monthly_departures(spark, src, out, ckpt, max_files=1).awaitTermination()
    arrive(second, src, 3)
    jobs.start_monthly_departures(spark, src, out, ckpt, max_files=1).awaitTermination()
    # a restart with nothing new changes nothing
    jobs.start_monthly_departures(spark, src, out, ckpt).awaitTermination()
    got = jobs.read_monthly_departures(spark, out).collect()
    assert canon(got) == canon(fl_ops.monthly_departures(flights).collect())


def test_account_totals_and_avg_delay_restart(spark, sf001, scratch):
    tx = read_table(spark, sf001, "bank_transactions")
    a, b = tx.randomSplit([0.3, 0.7], seed=5)
    src, out, ckpt = f"{scratch}/tx", f"{scratch}/tx_out", f"{scratch}/tx_ckpt"
    arrive(a, src, 2)
    jobs.start_account_totals(spark, src, out, ckpt).awaitTermination()
    arrive(b, src, 2)
    jobs.start_account_totals(spark, src, out, ckpt, max_files=1).awaitTermination()
    expected = tx.groupBy("acc_number").agg(F.count(F.lit(1)), F.sum("amount").cast("decimal(38,2)"))
    assert canon(jobs.read_account_totals(spark, out).collect()) == canon(expected.collect())

    flights = read_table(spark, sf001, "flights")
    src2, out2, ckpt2 = f"{scratch}/fl", f"{scratch}/fl_out", f"{scratch}/fl_ckpt"
    arrive(flights, src2, 4)
    jobs.start_avg_delay(spark, src2, out2, ckpt2, max_files=2).awaitTermination()
    got = {r.origincityname: r.avg_delay for r in jobs.read_avg_delay(spark, out2).collect()}
    exp = {r.origincityname: r.avg_delay for r in fl_ops.avg_delay(flights).collect()}
    assert got.keys() == exp.keys()
    assert all(math.isclose(got[k], exp[k], rel_tol=1e-9, abs_tol=1e-9) for k in exp)


def test_rate_stream_late_votes_do_not_override(spark, sf001, scratch):
    books = read_table(spark, sf001, "books")
    votes = read_table(spark, sf001, "book_votes")
    late, early = votes.where(F.col("seq") % 2 == 0), votes.where(F.col("seq") % 2 == 1)
    src, out, ckpt = f"{scratch}/v", f"{scratch}/v_out", f"{scratch}/v_ckpt"
    arrive(early, src, 2)
    jobs.start_rate(spark, src, out, ckpt).awaitTermination()
    arrive(late, src, 2)
    jobs.start_rate(spark, src, out, ckpt).awaitTermination()
    expected = cat_ops.latest_votes(books, votes)
    assert canon(jobs.read_rates(spark, out, books).collect()) == canon(expected.collect())


def test_changes_stream_restart_equals_batch(spark, sf001, scratch):
    books = read_table(spark, sf001, "books")
    changes = read_table(spark, sf001, "book_changes")
    votes = read_table(spark, sf001, "book_votes")
    books_path = f"{scratch}/books"
    books.write.parquet(books_path)
    csrc, vsrc, out, ckpt = f"{scratch}/c", f"{scratch}/vv", f"{scratch}/c_out", f"{scratch}/c_ckpt"
    c1, c2 = changes.randomSplit([0.6, 0.4], seed=11)
    v1, v2 = votes.randomSplit([0.5, 0.5], seed=13)
    arrive(c1, csrc, 2)
    arrive(v1, vsrc, 2)
    jobs.start_changes(spark, books_path, csrc, vsrc, out, ckpt, max_files=1).awaitTermination()
    first_snapshot = jobs.current_snapshot(spark, out)
    before = canon(spark.read.parquet(first_snapshot).collect())
    arrive(c2, csrc, 2)
    arrive(v2, vsrc, 2)
    jobs.start_changes(spark, books_path, csrc, vsrc, out, ckpt).awaitTermination()
    final = spark.read.parquet(jobs.current_snapshot(spark, out))
    assert canon(final.collect()) == canon(cat_ops.apply_requests(books, changes, votes).collect())
    # the earlier snapshot is still readable and unchanged
    assert canon(spark.read.parquet(first_snapshot).collect()) == before


def test_changes_stream_every_snapshot_equals_batch_over_its_log(spark, sf001, scratch):
    from tessera.streaming.sinks import committed_batches
    books = read_table(spark, sf001, "books")
    changes = read_table(spark, sf001, "book_changes")
    votes = read_table(spark, sf001, "book_votes")
    books_path = f"{scratch}/books"
    books.write.parquet(books_path)
    csrc, vsrc, out, ckpt = f"{scratch}/c", f"{scratch}/v", f"{scratch}/out", f"{scratch}/ckpt"
    # changes in small files so that later batches leave the id high-water mark unchanged
    changes.orderBy("seq").repartitionByRange(6, "seq").write.parquet(csrc)
    arrive(votes, vsrc, 3)
    jobs.start_changes(spark, books_path, csrc, vsrc, out, ckpt, max_files=1).awaitTermination()
    snapshots = jobs._committed_snapshots(spark, out)
    marks = [spark.read.parquet(f"{p}/high_water").first()["m"] for p in snapshots]
    assert len(snapshots) >= 4 and any(a == b for a, b in zip(marks, marks[1:]))
    batches = committed_batches(spark, f"{out}/log")
    for path in snapshots:
        upto = int(path.rsplit("/", 1)[1].split("-")[0])
        log = jobs._log_rows(spark, f"{out}/log", batch_ids=[b for b in batches if b <= upto])
        ch = log.where(F.col("op") != "vote").drop("rating")
        vt = log.where(F.col("op") == "vote").select("seq", "id", "rating")
        expected = cat_ops.apply_requests(books, ch, vt)
        assert canon(spark.read.parquet(f"{path}/books").collect()) == canon(expected.collect())
    final = spark.read.parquet(jobs.current_snapshot(spark, out))
    assert canon(final.collect()) == canon(cat_ops.apply_requests(books, changes, votes).collect())


def test_changelog_compaction_keeps_the_current_table(spark, scratch):
    from tessera.streaming.sinks import changelog_writer, latest_compaction, read_current
    out = f"{scratch}/log"
    write = changelog_writer(out, ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3)]]
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k string, v long"), i)
    # a replayed batch changes nothing
    write(spark.createDataFrame([("a", 99)], "k string, v long"), 4)
    assert latest_compaction(spark, out)[0] == 4
    assert sorted(tuple(r) for r in read_current(spark, out, ["k"]).collect()) == [("a", 3), ("b", 5), ("c", 1)]
    assert sorted(tuple(r) for r in read_current(spark, out, ["k"], upto=1).collect()) == [("a", 2), ("b", 1)]


def test_changes_stream_survives_a_failure_inside_a_batch(spark, sf001, scratch):
    books = read_table(spark, sf001, "books")
    changes = read_table(spark, sf001, "book_changes")
    votes = read_table(spark, sf001, "book_votes")
    books_path = f"{scratch}/books"
    books.write.parquet(books_path)
    csrc, vsrc, out, ckpt = f"{scratch}/c", f"{scratch}/v", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(changes, csrc, 3)
    arrive(votes, vsrc, 3)

    def failing(batch, batch_id):
        # logs the batch, then stops before publishing a snapshot, as a crashed driver would
        jobs.log_requests(batch, out, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")
        jobs.changes_publisher(spark, books_path, out)(batch, batch_id)

    cs = jobs.stream_files(spark, BOOK_CHANGES_SCHEMA, csrc, 2)
    vs = jobs.stream_files(spark, BOOK_VOTES_SCHEMA, vsrc, 2)
    q = jobs._start(jobs.request_log_rows(cs, vs), out, ckpt, True, mode="append", writer=failing)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None
    jobs.start_changes(spark, books_path, csrc, vsrc, out, ckpt, max_files=2).awaitTermination()
    final = spark.read.parquet(jobs.current_snapshot(spark, out))
    assert canon(final.collect()) == canon(cat_ops.apply_requests(books, changes, votes).collect())


def test_state_partitions_apply_to_the_stream_only(spark, sf001, scratch):
    flights = read_table(spark, sf001, "flights")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    arrive(flights, src, 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.start_monthly_departures(spark, src, out, ckpt, state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    import os
    state = os.path.join(ckpt, "state", "0")
    assert sorted(os.listdir(state))[:3] == ["0", "1", "2"] and "3" not in os.listdir(state)
    got = jobs.read_monthly_departures(spark, out).collect()
    assert canon(got) == canon(fl_ops.monthly_departures(flights).collect())
