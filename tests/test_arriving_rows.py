"""The clean feed and the editing sessions: rows in any order, with restarts, against plain loops."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators.sessions import editing_sessions
from tessera.schemas import BOOK_CHANGES
from tessera.sources.tables import read_table
from tessera.streaming import jobs


def plain_sessions(changes, gap):
    by_editor = defaultdict(list)
    for r in changes:
        by_editor[r.submitted_by].append((r.submitted_at, r.id))
    sessions = []
    for editor, requests in by_editor.items():
        requests.sort(key=lambda x: x[0])
        start = 0
        for i in range(1, len(requests) + 1):
            if i == len(requests) or requests[i][0] - requests[i - 1][0] >= gap:
                some = requests[start:i]
                sessions.append((editor, some[0][0], some[-1][0], len(some), sorted({b for _, b in some if b is not None})))
                start = i
    return sorted(sessions)


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_sessions_over_arriving_files(spark, table, request, scratch):
    changes = read_table(spark, request.getfixturevalue(table), "book_changes")
    rows = changes.collect()
    for i, part in enumerate(changes.randomSplit([1.0] * 4, seed=2)):
        part.repartition(2).write.mode("append").parquet(f"{scratch}/in")
        jobs.start_editing_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", 24, max_files=i % 2 + 1).awaitTermination()
    found = jobs.read_editing_sessions(spark, f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == plain_sessions(rows, timedelta(hours=24))
    assert sum(r.n_requests for r in found) == len(rows)


def test_a_late_request_joins_two_sessions_and_the_gap_itself_parts_them(spark, scratch):
    day = datetime(2020, 1, 1)
    request = lambda seq, hour, book: (seq, "patch", book, None, day + timedelta(hours=hour), "ann")
    batches = [[request(1, 0, 5), request(2, 30, None)], [request(3, 54, 5)], [request(4, 15, 7)], [request(5, 100, None)]]
    counts = []
    for rows in batches:
        spark.createDataFrame(rows, BOOK_CHANGES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.start_editing_sessions(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        counts.append(sorted((r.n_requests, r.book_ids) for r in jobs.read_editing_sessions(spark, f"{scratch}/out").collect()))
    assert counts == [[(1, []), (1, [5])], [(1, []), (1, [5]), (1, [5])], [(1, [5]), (3, [5, 7])], [(1, []), (1, [5]), (3, [5, 7])]]
    assert editing_sessions(spark.createDataFrame([], BOOK_CHANGES)).count() == 0


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_clean_feed_over_arriving_files(spark, table, request, scratch):
    flights = read_table(spark, request.getfixturevalue(table), "flights")
    # the first tenth arrives a second time, long after the first
    for i, part in enumerate([*flights.randomSplit([0.1, 0.5, 0.4], seed=4), flights.randomSplit([0.1, 0.5, 0.4], seed=4)[0]]):
        part.orderBy(F.rand(i)).repartition(2).write.mode("append").parquet(f"{scratch}/in")
        jobs.start_clean_feed(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", max_files=2, state_partitions=4).awaitTermination()
    rows = {tuple(r) for r in flights.collect()}
    valid = {r for r in rows if r[9] in (0, 1) and r[2] is not None and 1 <= r[2] <= 12}
    clean = list(map(tuple, jobs.read_clean_feed(spark, f"{scratch}/out").collect()))
    assert len(clean) == len(set(clean)) and set(clean) == valid
    assert {tuple(r) for r in jobs.read_clean_feed(spark, f"{scratch}/out", "quarantine").collect()} == rows - valid
