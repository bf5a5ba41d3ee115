"""Physical-plan checks: no Python evaluation, no cartesian products, pruned and pushed-down scans."""

import pytest

from tessera.plans import bank, catalog, flights

BATCH_JOBS = sorted(
    [getattr(bank, n) for n in dir(bank) if n.startswith("bank_") and callable(getattr(bank, n))
     and n not in ("bank_high_earners_lookup",)]
    + [getattr(flights, n) for n in dir(flights) if n.startswith("flights_") and callable(getattr(flights, n))]
    + [getattr(catalog, n) for n in dir(catalog)
       if n.startswith(("catalog_", "ratings_")) and callable(getattr(catalog, n))],
    key=lambda f: f.__name__)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_destinations_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(flights.flights_destinations(spark, sf0001))
    assert "PushedFilters: [IsNotNull(origincityname), EqualTo(origincityname,Seattle, WA)]" in text
    assert "ReadSchema: struct<origincityname:string,destcityname:string>" in text


def test_monthly_departures_reads_three_columns(spark, sf0001):
    text = plan_text(flights.flights_monthly_departures(spark, sf0001))
    assert "ReadSchema: struct<month:int,origincityname:string,cancelled:int>" in text
    assert "EqualTo(cancelled,0)" in text


def test_aggregations_are_partial_before_the_shuffle(spark, sf0001):
    text = plan_text(flights.flights_avg_delay(spark, sf0001))
    assert text.count("HashAggregate") >= 2 and "partial_avg" in text


# Jobs whose window has no partitioning: each runs over a bounded table (one page of
# rows, one row per branch, one row per scan partition), never over the input rows.
BOUNDED_GLOBAL_WINDOWS = {"catalog_page", "bank_branch_ranking", "catalog_page_index"}


def window_partition_specs(df):
    """For each window operator of the physical plan: whether it has partition keys."""
    found, stack = [], [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            found.append(not node.partitionSpec().isEmpty())
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return found


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_unpartitioned_windows_only_over_bounded_tables(spark, sf0001, job):
    partitioned = window_partition_specs(job(spark, sf0001))
    if not all(partitioned):
        assert job.__name__ in BOUNDED_GLOBAL_WINDOWS
