"""Shortest routes, triangles and cores of the flight network against plain searches."""

import heapq
from collections import defaultdict
from itertools import combinations

import pytest

from tessera.operators.networks import core_numbers, shortest_paths, triangles
from tessera.plans import flights


@pytest.fixture(params=["sf0001", "odd"])
def feed(spark, request):
    root = request.getfixturevalue(request.param)
    rows = spark.read.parquet(f"{root}/flights.parquet").select("origincityname", "destcityname", "distance").collect()
    links = defaultdict(set)
    for a, b, _ in rows:
        for city in (a, b):
            if city is not None:
                links[city]
        if a != b and None not in (a, b):
            links[a].add(b)
            links[b].add(a)
    return root, rows, links


def test_shortest_routes(spark, feed):
    root, rows, _ = feed
    lengths = {}
    for a, b, miles in rows:
        if None not in (a, b, miles) and miles >= 0:
            lengths[a, b] = min(miles, lengths.get((a, b), miles))
    leaving = defaultdict(list)
    for (a, b), miles in lengths.items():
        leaving[a].append((b, miles))
    best, queue = {}, [(0, "Seattle, WA")]
    while queue:
        total, city = heapq.heappop(queue)
        if city not in best:
            best[city] = total
            for b, miles in leaving[city]:
                heapq.heappush(queue, (total + miles, b))
    del best["Seattle, WA"]
    found = flights.flights_shortest_routes(spark, root).collect()
    assert {r.city: r.miles for r in found} == best and len(found) == len(best) > 100
    for r in found:
        assert r.path[0] == "Seattle, WA" and r.path[-1] == r.city and len(set(r.path)) == len(r.path)
        assert sum(lengths[x] for x in zip(r.path, r.path[1:])) == r.miles


def test_a_detour_may_be_shorter_and_free_rounds_are_not_taken(spark):
    edges = [("o", "a", 10), ("o", "b", 1), ("b", "c", 1), ("c", "a", 1), ("a", "d", 1), ("a", "a", 0), ("a", "c", 0), ("c", "a", 0), ("x", "o", 1)]
    edges = spark.createDataFrame(edges, "src string, dst string, length int")
    assert {r.node: (r.total, r.path) for r in shortest_paths(edges, "o").collect()} == {
        "a": (2, ["o", "b", "c", "a"]), "b": (1, ["o", "b"]), "c": (2, ["o", "b", "c"]), "d": (3, ["o", "b", "c", "a", "d"])}
    assert shortest_paths(edges, "nowhere").count() == shortest_paths(edges.where("false"), "o").count() == 0


def test_triangles(spark, feed):
    root, _, links = feed
    found = flights.flights_route_triangles(spark, root).collect()
    assert len(found) == len(links)
    for r in found:
        near = links[r.city]
        closed = sum(b in links[a] for a, b in combinations(near, 2))
        assert (r.n_neighbours, r.n_triangles) == (len(near), closed)
        assert r.closeness == (pytest.approx(closed / (len(near) * (len(near) - 1) / 2)) if len(near) > 1 else None)


def test_cores(spark, feed):
    root, _, links = feed
    left, cores, core = {c: set(n) for c, n in links.items()}, {}, 0
    while left:  # take away the least linked city again and again
        city = min(left, key=lambda c: len(left[c]))
        core = max(core, len(left[city]))
        cores[city] = core
        for other in left.pop(city):
            left[other].discard(city)
    assert {r.city: r.core for r in flights.flights_core_network(spark, root).collect()} == cores


def test_no_links(spark):
    none = spark.createDataFrame([], "u string, v string")
    assert triangles(none).count() == core_numbers(none).count() == 0
