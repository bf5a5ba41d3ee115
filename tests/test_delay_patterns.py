"""Delay cube and delay shifts against plain loops over the feed."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from tessera.operators.delay_shifts import delay_shifts
from tessera.plans import flights
from tessera.schemas import FLIGHTS


def cube_of(rows):
    names = ("carrier", "month", "origincityname")
    cells = defaultdict(list)
    for r in rows:
        for n in range(4):
            for some in combinations(names, n):
                cells[(",".join(some), *(r[c] if c in some else None for c in names))].append(r)
    return cells


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_cube_and_later_flights(spark, table, request, scratch):
    root = request.getfixturevalue(table)
    feed = spark.read.parquet(f"{root}/flights.parquet")
    for i, part in enumerate(feed.randomSplit([0.7, 0.3], seed=1)):
        part.write.parquet(f"{scratch}/in{i}")
        found = flights.run_delay_summary(spark, f"{scratch}/in{i}", f"{scratch}/store").collect()
    wanted = cube_of(feed.collect())
    assert len(found) == len(wanted)
    for r in found:
        rows = wanted[tuple(r)[:4]]
        delays = sorted(x.depdelay for x in rows if x.depdelay is not None and math.isfinite(x.depdelay))
        assert (r.n_flights, r.n_delays) == (len(rows), len(delays))
        routes = len({(x.origincityname, x.destcityname) for x in rows if x.destcityname is not None})
        assert abs(r.approx_routes - routes) <= 0.05 * routes
        if not delays:
            assert r.avg_delay is None and r.p90_delay is None
            continue
        assert r.avg_delay == pytest.approx(sum(delays) / len(delays))
        low, high = (np.searchsorted(delays, r.p90_delay, side) for side in ("left", "right"))
        near = 0.01 * len(delays) + 1
        assert low < high and low + 1 - near <= math.ceil(0.9 * len(delays)) <= high + near


def test_cube_of_no_flights(spark, scratch):
    spark.createDataFrame([], FLIGHTS).write.parquet(f"{scratch}/flights.parquet")
    assert flights.flights_delay_cube(spark, scratch).count() == 0


def plain_shifts(days, penalty):
    """The cheapest cut of one city's days, each a list of delays, with the fewest runs."""
    everything = np.concatenate(days)
    price = penalty * everything.var()
    best = [(-price, 0, ())]
    for j in range(1, len(days) + 1):
        best.append(min((best[i][0] + price + (run := np.concatenate(days[i:j])).var() * len(run), best[i][1] + 1, best[i][2] + (i,))
                        for i in range(j)))
    return best[-1][2]


def test_shifts_equal_a_plain_search(spark):
    rng = np.random.default_rng(2)
    rows, wanted = [], {}
    for city in range(6):
        days, level = [], 0.0
        for day in range(40):
            level += float(rng.choice([0, 0, 0, 0, 0, 0, 0, 40]))
            days.append(level + rng.normal(0, 5, int(rng.integers(1, 6))) if city else np.full(2, 3.0))
            rows += [(f"c{city}", date(2015, 1, 1) + timedelta(2 * day), float(x)) for x in days[-1]]
        cuts = [*plain_shifts(days, 20), 40]
        for a, b, c in zip(cuts, cuts[1:], cuts[2:]):
            wanted[f"c{city}", date(2015, 1, 1) + timedelta(2 * b)] = (np.concatenate(days[a:b]).mean(), np.concatenate(days[b:c]).mean())
    rows += [("c1", date(2015, 1, 1), None), ("c1", date(2020, 1, 1), math.nan), ("c9", date(2015, 1, 1), 5.0), ("c9", date(2015, 1, 1), math.inf)]
    feed = spark.createDataFrame(rows, "origincityname string, fl_date date, depdelay double")
    found = {(r.origincityname, r.shift_date): (r.avg_before, r.avg_after) for r in delay_shifts(feed).collect()}
    assert found.keys() == wanted.keys() and len(wanted) > 5
    assert all(found[k] == pytest.approx(wanted[k]) for k in wanted)
    assert delay_shifts(feed.where("false")).count() == 0
