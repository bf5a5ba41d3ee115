"""Hand-built boundary cases for the bank reports: NULLs, ties, empty sets and exact boundaries."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tessera.operators import bank as ops
from tessera.schemas import (BANK_ACCOUNT, BANK_BRANCH, BANK_CUSTOMER, BANK_EMPLOYEE, BANK_OWNS,
                             BANK_TRANSACTIONS)


def cust(spark, rows):
    return spark.createDataFrame(rows, BANK_CUSTOMER)


def emp(spark, rows):
    return spark.createDataFrame(rows, BANK_EMPLOYEE)


def branch(spark, rows):
    return spark.createDataFrame(rows, BANK_BRANCH)


def test_high_earners_ties_keep_lowest_sins(spark):
    e = emp(spark, [(s, "F", "L", D("80000.00"), 1) for s in (17, 3, 11, 5, 2, 13, 7)])
    b = branch(spark, [(1, "London", None, None)])
    got = [r.sin for r in ops.high_earners(e, b).collect()]
    assert got == [2, 3, 5, 7, 11]


def test_pay_gap_skips_branch_whose_manager_works_elsewhere(spark):
    e = emp(spark, [(1, "M", "Lon", D("90000"), 3), (2, "E", "Lon", D("50000"), 1),
                    (3, "M", "Ber", D("95000"), 3), (4, "E", "Ber", D("60000"), 3)])
    b = branch(spark, [(1, "London", 1, None), (3, "Berlin", 3, None)])
    got = {r.branch_name for r in ops.manager_pay_gap(e, b, limit=None).collect()}
    assert got == {"Berlin"}
    # the left join of the earners report still shows London
    assert "London" in {r.branch_name for r in ops.high_earners(e, b, 0, None).collect()}


def test_income_above_any_is_strict_and_needs_a_peer(spark):
    c = cust(spark, [(1, "A", "Butler", D("10"), None), (2, "B", "Butler", D("100"), None),
                     (3, "C", "X", D("20"), None), (4, "D", "Y", D("21"), None)])
    got = sorted(float(r.income) for r in ops.income_above_any(c, limit=None).collect())
    assert got == [21.0, 100.0]
    none = cust(spark, [(3, "C", "X", D("20"), None)])
    assert ops.income_above_any(none, limit=None).count() == 0


def test_lowest_paid_all_semantics(spark):
    b = branch(spark, [(1, "London", None, None)])
    e = emp(spark, [(1, "a", "x", D("5"), 1), (2, "b", "y", D("5"), 1), (3, "c", "z", D("9"), 1)])
    assert [r.sin for r in ops.lowest_paid(e, b).collect()] == [1, 2]
    e2 = e.unionByName(emp(spark, [(4, "d", "w", None, 1)]))
    assert ops.lowest_paid(e2, b).count() == 0


def test_exclusive_customers_with_and_without_co_owner_rule(spark):
    b = branch(spark, [(1, "New York", None, None), (2, "London", None, None)])
    a = spark.createDataFrame([(10, "SAV", D("1"), 1), (20, "SAV", D("1"), 2)], BANK_ACCOUNT)
    o = spark.createDataFrame([(1, 10), (2, 10), (2, 20)], BANK_OWNS)
    assert [r.customer_id for r in ops.exclusive_customers(o, a, b).collect()] == [1]
    assert ops.exclusive_customers(o, a, b, exclude_co_owners=True).count() == 0


def test_lookup_fails_for_manager_of_two_branches(spark):
    e = emp(spark, [(1, "a", "b", D("90000"), 1)])
    b = branch(spark, [(1, "London", 1, None), (2, "Paris", 1, None)])
    assert ops.high_earners(e, b, limit=None).count() == 2
    with pytest.raises(Exception):
        ops.high_earners_lookup(e, b).collect()


def test_lookup_equals_join_when_unambiguous(spark):
    e = emp(spark, [(1, "a", "b", D("90000"), 1), (2, "c", "d", D("95000"), 1), (3, "e", "f", None, 1)])
    b = branch(spark, [(1, "London", 1, None), (2, "Paris", None, None)])
    assert ops.high_earners_lookup(e, b, limit=None).collect() == ops.high_earners(e, b, limit=None).collect()


def test_covers_branches_of_empty_divisor_gives_nothing(spark):
    c = cust(spark, [(1, "Helen", "Morgan", D("9000"), None), (2, "X", "Y", D("9000"), None)])
    a = spark.createDataFrame([(10, "SAV", D("1"), 1)], BANK_ACCOUNT)
    o = spark.createDataFrame([(2, 10)], BANK_OWNS)
    assert ops.covers_branches_of(c, o, a).count() == 0
    o2 = spark.createDataFrame([(1, 10), (2, 10)], BANK_OWNS)
    assert sorted(r.customer_id for r in ops.covers_branches_of(c, o2, a).collect()) == [1, 2]


def test_branch_counts_and_surname_pattern(spark):
    c = cust(spark, [(1, "a", "Stone", D("1"), None), (2, "b", "STEELE", D("1"), None),
                     (3, "c", "Smith", D("1"), None)])
    a = spark.createDataFrame([(n, "SAV", D(str(n)), n % 10) for n in range(1, 13)], BANK_ACCOUNT)
    owns = [(1, n) for n in (1, 2, 3)] + [(2, n) for n in (4, 5, 6, 7)] + [(3, n) for n in (8, 9, 10, 11, 12)]
    o = spark.createDataFrame(owns, BANK_OWNS)
    assert sorted(r.customer_id for r in ops.customers_by_branch_count(c, o, a, limit=None).collect()) == [2, 3]
    got = ops.avg_balance_by_surname(c, o, a, limit=None).collect()
    assert [(r.customer_id, r.avg_balance) for r in got] == [(2, 5.5)]


def test_income_by_age_cohort_boundaries(spark):
    as_of = dt.date(2020, 6, 1)
    rows = [(1, "a", "b", D("100"), dt.date(2001, 6, 2)),   # 18 -> young
            (2, "a", "b", D("200"), dt.date(2000, 6, 1)),   # 20 -> neither
            (3, "a", "b", D("300"), dt.date(1960, 6, 1)),   # 60 -> neither
            (4, "a", "b", D("400"), dt.date(1959, 5, 1))]   # 61 -> old
    r = ops.income_by_age(cust(spark, rows), as_of).collect()
    assert [(x.over_sixty_avg_income, x.under_twenty_avg_income) for x in r] == [(400.0, 100.0)]
    assert ops.income_by_age(cust(spark, rows[1:]), as_of).count() == 0


def test_leap_day_birthday_reached_on_first_of_march(spark):
    rows = [(1, "a", "b", D("1"), dt.date(2000, 2, 29))]
    df = cust(spark, rows)
    from pyspark.sql import functions as F
    age = lambda d: df.select(ops.completed_years(F.col("birth_date"), F.lit(d).cast("date"))).first()[0]
    assert age(dt.date(2021, 2, 28)) == 20
    assert age(dt.date(2021, 3, 1)) == 21


def test_outlier_boundary_is_exact(spark):
    a = spark.createDataFrame([(1, "SAV", D("0"), 1), (2, "SAV", D("0"), 1)], BANK_ACCOUNT)
    t = spark.createDataFrame([(1, 1, D("9")), (1, 2, D("1")), (2, 2, D("1")), (3, 2, D("1"))],
                              BANK_TRANSACTIONS)
    # account 1 holds 9, account 2 holds 1, 1, 1: the type mean is 12 / 4 = 3, so account 1
    # sits exactly on the boundary 9 >= 3 * 3
    got = {(r.acc_number, r.trans_number) for r in ops.outlier_transactions(a, t, factor=3, limit=None).collect()}
    assert got == {(1, 1)}


def test_reconciliation_sums_exactly(spark):
    b = branch(spark, [(1, "London", None, None)])
    a = spark.createDataFrame([(1, "SAV", D("1.00"), 1)], BANK_ACCOUNT)
    t = spark.createDataFrame([(1, 1, D("0.10")), (2, 1, D("0.20")), (3, 1, None)], BANK_TRANSACTIONS)
    r = ops.account_reconciliation(a, t, b, min_transactions=3).first()
    assert (r.tot_amount, r.cur_balance) == (D("0.30"), D("0.70"))


def test_headcount_and_payroll_of_missing_branch(spark):
    b = branch(spark, [(1, "London", None, None)])
    e = emp(spark, [(1, "a", "b", D("5"), 1)])
    assert tuple(ops.branch_headcount(e, b, "New York").first()) == (0, 0)
    assert ops.branch_payroll(e, b, "New York").first()[0] is None


def test_table_problems_on_dirty_rows(spark):
    # made-up dirty rows: a repeated key, NULL keys and dangling references
    c = cust(spark, [(1, "a", "b", D("1"), None), (1, "a", "b", D("2"), None), (None, "x", "y", None, None)])
    a = spark.createDataFrame([(10, "SAV", D("1"), 1), (11, "SAV", D("1"), 9)], BANK_ACCOUNT)
    o = spark.createDataFrame([(1, 10), (2, 10), (1, 12)], BANK_OWNS)
    t = spark.createDataFrame([(1, 10, D("1")), (1, 13, D("1")), (None, 10, D("1"))], BANK_TRANSACTIONS)
    e = emp(spark, [(5, "a", "b", D("1"), 1), (6, "a", "b", D("1"), 8)])
    b = branch(spark, [(1, "London", 5, None), (2, "Paris", 77, None), (2, "Rome", None, None)])
    got = {tuple(r) for r in ops.tables_problems(c, a, o, t, e, b).collect()}
    assert got == {
        ("bank_customer", "1", "duplicate_key"), ("bank_customer", None, "null_key"),
        ("bank_owns", "2:10", "missing_customer"), ("bank_owns", "1:12", "missing_account"),
        ("bank_transactions", "1:13", "missing_account"), ("bank_transactions", None, "null_key"),
        ("bank_account", "11", "missing_branch"), ("bank_employee", "6", "missing_branch"),
        ("bank_branch", "2", "duplicate_key"), ("bank_branch", "2", "missing_manager"),
    }
