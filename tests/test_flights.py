"""Flight analytics checked against brute-force Python over the same rows."""

import collections
import math

import pytest

from tessera.operators import flights as ops
from tessera.sources.tables import read_table
from tessera.sources.text import NULL_MARKER, text_lines, write_text
from tessera.schemas import FLIGHTS


@pytest.fixture(scope="module")
def feed(spark, sf001):
    df = read_table(spark, sf001, "flights")
    return df, [r.asDict() for r in df.collect()]


def test_reachable_matches_bfs(spark, feed):
    df, rows = feed
    adj = collections.defaultdict(set)
    for r in rows:
        if r["destcityname"] is not None:
            adj[r["origincityname"]].add(r["destcityname"])
    start = ops.SEATTLE
    dist, queue = {start: 0}, collections.deque([start])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    expected = {k: v for k, v in dist.items() if k != start}
    assert {r.city: r.hops for r in ops.reachable_cities(df).collect()} == expected
    two = {r.city: r.hops for r in ops.reachable_cities(df, max_hops=2).collect()}
    assert two == {k: v for k, v in expected.items() if v <= 2}
    assert ops.reachable_cities(df, origin="Nowhere, ZZ").count() == 0


def test_route_components_match_union_find(spark, feed):
    df, rows = feed
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        o, d = r["origincityname"], r["destcityname"]
        find(o)
        if d is not None:
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)], parent[min(a, b)] = min(a, b), min(a, b)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expected = {x: min(v, key=lambda s: s.encode()) for v in groups.values() for x in v}
    assert {r.city: r.component for r in ops.route_components(df).collect()} == expected


def test_components_on_small_graph(spark):
    rows = [("b", "a"), ("c", "d"), ("d", "e"), ("x", "x"), ("y", None)]
    df = spark.createDataFrame([(1, None, 1, "c", 1, o, d, None, None, 0, 1) for o, d in rows], FLIGHTS)
    got = {r.city: r.component for r in ops.route_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "x": "x", "y": "y"}


def test_best_connected_counts_null_and_self_loops(spark):
    rows = [("A", "A"), ("A", None), ("A", "B"), ("A", "B"), ("B", "A")]
    df = spark.createDataFrame([(1, None, 1, "c", 1, o, d, None, None, 1, 1) for o, d in rows], FLIGHTS)
    assert [tuple(r) for r in ops.best_connected(df).collect()] == [("A", 3)]
    assert ops.best_connected(df.limit(0)).count() == 0


def rank_ok(values, q, got, n):
    values = sorted(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= 0.01 * n + 1 for p in positions)


def test_delay_quantiles_rank_error(spark, feed):
    df, rows = feed
    per = collections.defaultdict(list)
    for r in rows:
        if r["depdelay"] is not None:
            per[r["origincityname"]].append(r["depdelay"])
    got = ops.delay_quantiles(df).collect()
    assert {r.origincityname for r in got} == set(per)
    for r in got:
        vals = per[r.origincityname]
        assert r.n_delays == len(vals)
        assert rank_ok(vals, 0.5, r.p50_delay, len(vals))
        assert rank_ok(vals, 0.9, r.p90_delay, len(vals))


def test_destinations_approx_within_bound(spark, feed):
    df, rows = feed
    exact = collections.defaultdict(set)
    origins = set()
    for r in rows:
        origins.add(r["origincityname"])
        if r["destcityname"] is not None:
            exact[r["origincityname"]].add(r["destcityname"])
    got = {r.origincityname: r.approx_destinations for r in ops.destinations_approx(df).collect()}
    assert set(got) == origins
    for o, est in got.items():
        n = len(exact[o])
        assert abs(est - n) <= 0.05 * n


def test_delay_preview_law(spark, feed):
    df, rows = feed
    got = [r.depdelay for r in ops.delay_preview(df, 100).collect()]
    assert len(got) == 100
    pool = collections.Counter(r["depdelay"] for r in rows)
    assert not collections.Counter(got) - pool
    assert ops.delay_preview(df.limit(7), 100).count() == 7


def test_ingest_validate_keeps_values_and_drops_repeats(spark):
    base = (1, None, 1, "c", 1, "A", "B", -0.0, 1.0, 0, 5)
    rows = [base, base, (1, None, 1, "c", 1, "A", "B", 0.0, 1.0, 0, 5),
            (2, None, 13, "c", 1, "A", "B", 1.0, 1.0, 0, 5), (3, None, 1, "c", 1, "A", "B", 1.0, 1.0, None, 5),
            (4, None, None, "c", 1, "A", "B", 1.0, 1.0, 1, 5), (5, None, 2, "c", 1, "A", "B", 1.0, 1.0, 2, 5)]
    df = spark.createDataFrame(rows, FLIGHTS)
    clean = ops.clean_feed(df).collect()
    assert sorted(str(r.depdelay) for r in clean) == ["-0.0", "0.0"]
    assert sorted(r.flight_id for r in ops.invalid_rows(df).collect()) == [2, 3, 4, 5]


def test_cleaning_the_feed_keeps_no_rows_in_memory_before_the_shuffle(spark, sf0001):
    plan = ops.clean_feed(read_table(spark, sf0001, "flights"))._jdf.queryExecution().executedPlan().toString()
    before, after = plan.split("Exchange")[1], plan.split("Exchange")[0]
    assert "FileScan" in before and "Aggregate" not in before and "Sort" not in before
    # afterwards rows are sorted, which can spill, instead of being kept in a table of distinct rows
    assert "Sort" in after and "Aggregate" not in after


def test_cleaning_the_feed_compares_nulls_and_nan_as_equal(spark):
    nan = float("nan")
    rows = [(1, None, 1, None, 1, "A", None, nan, None, 0, 5)] * 3 + [(1, None, 1, None, 1, "A", None, None, nan, 0, 5)] * 2
    assert len(ops.clean_feed(spark.createDataFrame(rows, FLIGHTS)).collect()) == 2


def test_text_lines_round_trip(spark, scratch):
    df = spark.createDataFrame([("a", None, 3), ("b\tc", "x", None)], "s string, t string, n bigint")
    lines = [r.value for r in text_lines(df.limit(1)).collect()]
    assert lines == ["a\t" + NULL_MARKER + "\t3"]
    out = f"{scratch}/one"
    write_text(df.limit(1), out, single_file=True)
    back = [r.value for r in spark.read.text(out).collect()]
    assert back == lines and back[0].split("\t") == ["a", NULL_MARKER, "3"]


def test_export_job_end_to_end(spark, sf001, scratch):
    from tessera.plans.flights import run_text_export
    out = f"{scratch}/export"
    lines = [r.value for r in run_text_export(spark, f"{sf001}/flights.parquet", out, single_file=True).collect()]
    best = ops.best_connected(read_table(spark, sf001, "flights")).first()
    assert lines == [f"{best.origincityname}\t{best.n_destinations}"]


def test_sql_over_registered_views_equals_dataframe_job(spark, sf001):
    from tessera.sources.tables import register_views
    register_views(spark, sf001, ["flights"])
    by_sql = spark.sql("SELECT origincityname, COUNT(*) AS n_destinations FROM "
                       "(SELECT DISTINCT origincityname, destcityname FROM flights) GROUP BY origincityname")
    assert sorted(by_sql.collect()) == sorted(ops.route_degree(read_table(spark, sf001, "flights")).collect())
