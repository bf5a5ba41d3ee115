from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tessera.operators.bundles import branch_bundles
from tessera.plans.bank import bank_branch_bundles


def plain_bundles(owns, accounts, min_share):
    branch, used = dict(accounts), defaultdict(set)
    for customer, account in owns:
        if branch.get(account) is not None:
            used[customer].add(branch[account])
    needed, n = max(1, Fraction(str(min_share)) * len(used)), len(used)
    common = {b for b, k in Counter(b for some in used.values() for b in some).items() if k >= needed}
    found, size = {}, 2
    while True:  # a set can only be common if all smaller ones are
        counts = Counter(s for some in used.values() for s in combinations(sorted(some & common), size)
                         if size == 2 or all(t in found for t in combinations(s, size - 1)))
        new = {s: k for s, k in counts.items() if k >= needed}
        if not new:
            return {s: (k, k / n) for s, k in found.items()}
        found |= new
        size += 1


@pytest.mark.parametrize("table", ["sf0001", "sf001", "odd"])
def test_bundles(spark, table, request):
    root = request.getfixturevalue(table)
    owns = spark.read.parquet(f"{root}/bank_owns.parquet").select("customer_id", "acc_number").collect()
    accounts = spark.read.parquet(f"{root}/bank_account.parquet").select("acc_number", "branch_number").collect()
    found = bank_branch_bundles(spark, root).collect()
    assert {tuple(r.branches): (r.n_customers, r.share) for r in found} == plain_bundles(owns, accounts, 0.002)


def test_a_share_that_is_just_reached_counts(spark):
    owns = spark.createDataFrame([(c, 10 * c + i) for c in range(1, 1001) for i in range(2)], "customer_id long, acc_number long")
    account = owns.selectExpr("acc_number", "if(customer_id <= 7, acc_number % 10, 5) as branch_number")
    assert [tuple(r) for r in branch_bundles(owns, account, 0.007).collect()] == [([0, 1], 7, 0.007)]
    assert branch_bundles(owns, account, 0.008).count() == branch_bundles(owns.where("false"), account).count() == 0
