"""Reports over a small bank, feed and catalog made up for the tests, against rows written out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from conftest import canon, ordered
from tessera import schemas as s
from tessera.operators import bank, catalog, flights


@pytest.fixture(scope="module")
def t(spark):
    rows = {
        "branch": (s.BANK_BRANCH, [(1, "London", 10, None), (2, "Latveria", 11, None), (3, "London", None, None),
                                   (4, "Berlin", None, None)]),
        "employee": (s.BANK_EMPLOYEE, [(10, "Ann", "Lee", D(100), 1), (11, "Phillip", "Edwards", D(300), 2),
                                       (12, "Bo", None, None, 1), (13, "X", "Y", D(50), 1), (14, "N", "N", D(999), None)]),
        "customer": (s.BANK_CUSTOMER, [(1, "A", "Z", D(60000), None), (2, "B", "Z", D(70000), None),
                                       (3, "C", None, D(70000), None), (4, "D", "D", D("70000.01"), None),
                                       (5, "E", "E", None, None), (6, "F", "F", D(100000), None)]),
        "account": (s.BANK_ACCOUNT, [(100, "SAV", D(200000), 1), (101, "BUS", None, 2), (102, None, D(110000), 2),
                                     (103, "SAV", D("110000.01"), 2), (104, "sav", D(-5), 3)]),
        "owns": (s.BANK_OWNS, [(6, 100), (6, 101), (4, 104), (4, 103), (1, 100), (2, 102)]),
        "transactions": (s.BANK_TRANSACTIONS, [(1, 100, D(10)), (2, 100, None), (5, 100, D(5)), (1, 103, D(-1)),
                                               (1, 101, None), (1, 999, D(3))]),
    }
    return {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()}


def same(df, expected):
    assert ordered(df.collect()) == ordered(expected)


def same_set(df, expected):
    assert canon(df.collect()) == canon(expected)


def test_customers_and_their_accounts(t):
    same(bank.income_band(t["customer"]), [("C", None, D(70000)), ("B", "Z", D(70000)), ("A", "Z", D(60000))])
    owners = lambda over: bank.accounts_of_multi_branch_owners(
        t["customer"], t["owns"], t["account"], t["branch"], income_over=over)
    rich = [(6, D(100000), 100, 1), (6, D(100000), 101, 2)]
    same(owners(90000), rich)
    same(owners(70000), [(4, D("70000.01"), 103, 2), (4, D("70000.01"), 104, 3), *rich])
    same(bank.accounts_by_type(t["customer"], t["owns"], t["account"]),
         [(1, "SAV", 100, D(200000)), (4, "SAV", 103, D("110000.01")), (6, "BUS", 101, None), (6, "SAV", 100, D(200000))])
    same_set(bank.customer_portfolio(t["customer"], t["owns"], t["account"], t["transactions"]),
             [(1, 1, 1, D(200000), 3, D(15)), (2, 1, 1, D(110000), 0, None), (3, 0, 0, None, 0, None),
              (4, 2, 2, D("109995.01"), 1, D(-1)), (5, 0, 0, None, 0, None), (6, 2, 2, D(200000), 4, D(15))])
    same_set(bank.joint_accounts(t["owns"], t["account"]).select("acc_number", "n_owners"), [(100, 2)])


def test_branches(t):
    same(bank.large_accounts_by_manager(t["account"], t["branch"], t["employee"]), [("Latveria", 103, D("110000.01"))])
    same(bank.branch_salary_stats(t["employee"], t["branch"]), [("Latveria", D(0), 300.0), ("London", D(50), 75.0)])
    tables = t["branch"], t["employee"], t["account"]
    same_set(bank.branch_summary(*tables),
             [(1, "London", "Ann", "Lee", 3, D(150), 1, D(200000)),
              (2, "Latveria", "Phillip", "Edwards", 1, D(300), 3, D("220000.01")),
              (3, "London", None, None, 0, None, 1, D(-5)), (4, "Berlin", None, None, 0, None, 0, None)])
    same_set(bank.branch_ranking(*tables),
             [(1, "London", 1, D(200000), 2, 50.0), (2, "Latveria", 3, D("220000.01"), 1, 300.0),
              (3, "London", 1, D(-5), 3, None), (4, "Berlin", 0, None, 4, None)])
    mean = lambda n: bank.avg_transaction_by_type(t["account"], t["transactions"], t["branch"], min_accounts=n)
    latveria = [("Latveria", "BUS", None), ("Latveria", "SAV", -1.0)]
    same(mean(3), latveria)
    same(mean(1), [*latveria, ("London", "SAV", 7.5)])


@pytest.mark.parametrize("chunk_width", [2, 1 << 20])
def test_statements_run_on_from_row_to_row(t, chunk_width):
    same_set(bank.account_statements(t["account"], t["transactions"], chunk_width),
             [(100, 1, D(10), D(10), D(199990)), (100, 2, None, D(10), D(199990)), (100, 5, D(5), D(15), D(199985)),
              (103, 1, D(-1), D(-1), D("110001.01")), (101, 1, None, None, None)])


def test_accounts_stay_in_place_when_they_meet_branches_and_types(spark, t):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (bank.large_accounts_by_manager(t["account"], t["branch"], t["employee"]),
                   bank.avg_transaction_by_type(t["account"], t["transactions"], t["branch"]),
                   bank.outlier_transactions(t["account"], t["transactions"])):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert "BroadcastHashJoin [branch_number" in plan or "BroadcastHashJoin [acc_type" in plan
            assert "SortMergeJoin [acc_type" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_flight_reports(spark):
    day, first = dt.date(2015, 1, 1), (1, dt.date(2015, 1, 1), 1, "AA", 1, "A", "B", 5.0, 7.0, 0, 10)
    feed = spark.createDataFrame(
        [first, first, (2, day, 1, "AA", 1, "A", None, None, None, 1, 10), (3, day, None, "AA", 1, "A", "C", -2.0, -4.0, 0, 10),
         (4, day, 2, "B6", 1, "S", "A", None, None, None, 10)], s.FLIGHTS)
    same_set(flights.destinations(feed, "A"), [("B",), ("C",), (None,)])
    same(flights.monthly_departures(feed), [("A", None, 1), ("A", 1, 2)])
    same_set(flights.avg_delay(feed), [("A", 8 / 3)])
    same_set(flights.origin_summary(feed), [("A", 4, 3, 3, 8 / 3), ("S", 1, 0, 1, None)])
    same_set(flights.carrier_delays(feed), [("AA", 1, 3, 1, 1 / 3, 5.0, 7.0), ("AA", None, 1, 0, 0.0, -2.0, -4.0),
                                            ("B6", 2, 1, 0, 0.0, None, None)])
    same_set(flights.route_components(feed), [("A", "A"), ("B", "A"), ("C", "A"), ("S", "A")])


def test_catalog_reports(spark):
    rows = [{"id": 4, "title": " Dune", "author": "H"}, {"id": 2, "title": "dune", "author": "", "avg_rating": 4.0},
            {"id": 3, "title": "dune", "author": "H", "avg_rating": 2.0}, {"id": 5, "title": "x" * 256},
            {"id": 6, "title": "y" * 255}, {"id": 7}]
    books = spark.createDataFrame([tuple(r.get(c) for c in s.BOOK_COLUMNS) for r in rows], s.BOOKS)
    votes = spark.createDataFrame([(1, 4, "5", None), (2, 3, "1", None), (3, 3, "six", None), (4, 9, "5", None)], s.BOOK_VOTES)
    ratings = spark.createDataFrame([(1, 3, 5), (1, 2, 5), (1, 4, None), (2, 1, None)], "id long, month int, rates int")
    same_set(catalog.duplicate_titles(books), [("dune", 3, 2, 2)])
    same_set(catalog.length_violations(books), [(5, "title", 256)])
    same_set(catalog.author_summary(books, votes), [("H", 2, 1, 2.0, 2), ("Unknown", 4, 1, 4.0, 0)])
    same_set(catalog.peak_month(ratings), [(1, 2, 5, 10)])
