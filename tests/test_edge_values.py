"""Hand-computed results at unusual parameter values and inputs."""

from decimal import Decimal

import pytest

from tessera.functions.columns import vote_number
from tessera.operators import bank, catalog, flights
from tessera.plans.catalog import run_apply_changes


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    money = "decimal(18,2)"
    make = lambda data, schema: spark.createDataFrame(data, schema)
    D = Decimal
    return {
        "customer": make([(1, "A", "Butler", D(100)), (2, "B", "Stone", D(115)), (3, "C", "Steele", D(116))],
                         f"customer_id long, first_name string, last_name string, income {money}"),
        "owns": make([(1, 10), (2, 11)], "customer_id long, acc_number long"),
        "account": make([(10, "SAV", D(50), 1), (11, "SAV", D(70), 1), (12, "SAV", D(5), 2)],
                        f"acc_number long, acc_type string, balance {money}, branch_number long"),
        "transactions": make([(1, 10, D(9)), (1, 11, D(11))], f"trans_number long, acc_number long, amount {money}"),
        "branch": make([(1, "London", 7), (2, "London", 7)], "branch_number long, branch_name string, manager_sin long"),
        "employee": make([(7, "M", "N", D(80000))], f"sin long, first_name string, last_name string, salary {money}"),
    }


def test_fractional_factors_are_exact(tables):
    above = bank.income_above_any(tables["customer"], "Butler", 1.15, None)
    assert rows(above) == [("C", "Steele", Decimal("116.00"))]
    outliers = bank.outlier_transactions(tables["account"], tables["transactions"], 1.1, None)
    assert [r.acc_number for r in outliers.collect()] == [11]  # its mean of 11 is exactly 1.1 times 10


def test_customers_and_accounts_without_rows_count_as_zero(tables):
    t = tables
    assert bank.customers_by_branch_count(t["customer"], t["owns"], t["account"], 0, None, None).count() == 3
    found = bank.avg_balance_by_surname(t["customer"], t["owns"], t["account"], "S%e%", 0, None)
    assert [(r.customer_id, r.avg_balance) for r in found.collect()] == [(2, 70.0), (3, None)]
    totals = bank.account_reconciliation(t["account"], t["transactions"], t["branch"], "London", 0, None)
    assert [(r.acc_number, r.tot_amount, r.cur_balance) for r in totals.collect()] == \
        [(12, None, None), (10, Decimal(9), Decimal(41)), (11, Decimal(11), Decimal(59))]


def test_ambiguous_lookup_fails_whatever_is_read(tables):
    with pytest.raises(Exception, match="more than one branch"):
        bank.high_earners_lookup(tables["employee"], tables["branch"], limit=None).count()


def test_votes_and_titles(spark):
    votes = spark.createDataFrame([("4",), ("4\n",), (" 4 ",)], "rating string")
    assert [r[0] is not None for r in votes.select(vote_number("rating")).collect()] == [True, False, True]
    books = spark.createDataFrame([(1, "Ab"), (2, "　ab "), (3, "c")], "id long, title string")
    assert rows(catalog.duplicate_titles(books)) == [("ab", 2, 1, 2)]


def test_text_behind_a_document_makes_it_invalid(spark):
    bodies = ['{"title":"a"}', '{"title":"a"}] zzz', '{"title":"a"} {}']
    docs = spark.createDataFrame([(str(i), b, None) for i, b in enumerate(bodies)],
                                 "doc_key string, body string, exported_at timestamp")
    assert [r.id for r in catalog.import_documents(docs).collect()] == ["0"]


def test_route_delays(spark):
    feed = spark.createDataFrame([("A", "B", 1.0), ("A", "B", -3.0), ("A", "B", None), ("B", "A", 5.0), ("A", None, 2.0)],
                                 "origincityname string, destcityname string, depdelay double")
    assert rows(flights.route_delays(feed, 2)) == [("A", "B", 2, -1.0)]


def test_dormant_accounts(tables):
    t = tables
    found = bank.dormant_accounts(t["account"], t["transactions"], t["owns"], t["customer"], t["branch"])
    assert rows(found) == [(12, None, None, None, "SAV", Decimal("5.00"), 2, "London")]


def test_a_reused_store_refuses_late_requests_and_high_ids(spark, sf0001, scratch):
    changes = spark.read.parquet(f"{sf0001}/book_changes.parquet")
    votes = f"{sf0001}/book_votes.parquet"
    books = f"{sf0001}/books.parquet"
    middle = changes.agg({"seq": "avg"}).first()[0]
    early = changes.where(changes.seq <= middle)
    early.write.parquet(f"{scratch}/early")
    late = early.where(early.seq > early.agg({"seq": "min"}).first()[0])
    late.write.parquet(f"{scratch}/without-first")
    high = early.limit(1).selectExpr("cast(9000000000000000000 as bigint) as seq", "op", "9000000000000 as id", "fields", "submitted_at", "submitted_by")
    early.unionByName(high).write.parquet(f"{scratch}/high")
    run = lambda name: run_apply_changes(spark, books, f"{scratch}/{name}", votes, f"{scratch}/store")
    run("without-first")
    with pytest.raises(ValueError, match="late requests"):
        run("early")
    with pytest.raises(ValueError, match="book id"):
        run_apply_changes(spark, books, f"{scratch}/early", votes, f"{scratch}/other")
        run_apply_changes(spark, books, f"{scratch}/high", votes, f"{scratch}/other")
