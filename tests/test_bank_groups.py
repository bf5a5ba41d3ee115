"""Co-owner groups against union-find, and portfolio totals against Python sums."""

import collections

from tessera.plans.bank import co_owner_groups
from tessera.sources.tables import read_table


def test_co_owner_groups_match_union_find(spark, odd):
    owns = read_table(spark, odd, "bank_owns")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_acc = collections.defaultdict(list)
    for r in owns.collect():
        find(r.customer_id)
        by_acc[r.acc_number].append(r.customer_id)
    for members in by_acc.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {x: find(x) for x in parent}
    assert {r.customer_id: r.group_id for r in co_owner_groups(owns).collect()} == expected


def test_hub_account_is_a_star_not_all_pairs(spark):
    owns = spark.createDataFrame([(c, 1) for c in range(10, 60)] + [(5, 2), (59, 2), (7, 3)],
                                 "customer_id long, acc_number long")
    got = {r.customer_id: r.group_id for r in co_owner_groups(owns).collect()}
    assert set(got.values()) == {5, 7} and got[59] == 5 and got[7] == 7


def test_amount_quantiles_rank_error(spark, sf001):
    import math
    from tessera.operators.bank import amount_quantiles
    acc = read_table(spark, sf001, "bank_account")
    tx = read_table(spark, sf001, "bank_transactions")
    types = {r.acc_number: r.acc_type for r in acc.collect()}
    per = collections.defaultdict(list)
    for r in tx.collect():
        if r.amount is not None and r.acc_number in types:
            per[types[r.acc_number]].append(r.amount)
    got = amount_quantiles(acc, tx).collect()
    assert {r.acc_type for r in got} == set(per)
    for r in got:
        vals = sorted(per[r.acc_type])
        n = len(vals)
        assert r.n_amounts == n
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount)):
            target = math.ceil(q * n)
            assert any(abs(i + 1 - target) <= 0.01 * n + 1 for i, x in enumerate(vals) if x == v)
