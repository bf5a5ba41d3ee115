"""Customer release: groups share their limits, none can be cut further, and the figures are the customers' own."""

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from tessera.operators.release import customer_release, group_limits
from tessera.sources.tables import read_table


def can_be_cut(values, k):
    counts = sorted(collections.Counter(values).items())
    lower = 0
    for _, n in counts[:-1]:
        lower += n
        if lower >= k and len(values) - lower >= k:
            return True
    return False


@pytest.mark.parametrize("local_rows", [50, 50_000])
def test_groups_are_large_enough_and_cannot_be_cut(spark, local_rows):
    rng = random.Random(5)
    people = {}
    for i in range(900):
        birth = None if i % 10 == 0 else dt.date(1950, 1, 1) + dt.timedelta(rng.choice([0, rng.randrange(9000)]))
        income = None if i % 300 == 1 else Decimal(rng.choice([65000, 65000, rng.randrange(-50, 90000)])) + Decimal("0.25")
        people[i] = (birth, income)
    # two hundred customers who differ in nothing cannot be cut, however many they are
    people.update({i: (dt.date(1800, 1, 1), Decimal("1.00")) for i in range(900, 1100)})
    table = spark.createDataFrame([(i, *p) for i, p in people.items()],
                                  "customer_id long, birth_date date, income decimal(18,2)")
    groups = collections.defaultdict(list)
    for r in group_limits(table, 20, local_rows).collect():
        groups[tuple(r)[1:]].append(people[r.customer_id])
    # three customers without income are too few to be shown
    few = [p for p in people.values() if p[1] is None]
    assert len(few) < 20 and sum(map(len, groups.values())) == len(people) - len(few)
    for limits, members in groups.items():
        assert len(members) >= 20
        for values, ends in ((list(c), e) for c, e in zip(zip(*members), (limits[:2], limits[2:]))):
            if values[0] is None:
                assert set(values) == {None} and ends == (None, None)
            else:
                assert (min(values), max(values)) == ends and not can_be_cut(values, 20)


def test_figures_are_those_of_the_customers(spark, sf001):
    customer, owns, account = (read_table(spark, sf001, t) for t in ("bank_customer", "bank_owns", "bank_account"))
    balances = {r.acc_number: r.balance for r in account.collect()}
    held = collections.defaultdict(list)
    for r in owns.collect():
        held[r.customer_id].append(balances[r.acc_number])
    rows = customer_release(customer, owns, account).collect()
    total = lambda values: sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    shown = collections.Counter((r.n_accounts, r.total_balance) for r in rows)
    everyone = collections.Counter((len(held[r.customer_id]), total(held[r.customer_id])) for r in customer.collect())
    assert not shown - everyone and len(rows) > 0.9 * sum(everyone.values())
    assert min(collections.Counter(tuple(r)[:4] for r in rows).values()) >= 20


def test_no_customers(spark):
    none = spark.createDataFrame([], "customer_id long, birth_date date, income decimal(18,2)")
    assert group_limits(none).count() == 0
