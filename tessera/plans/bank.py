"""Bank jobs: read the bank tables under ``root`` and run one report.

Defaults are the bank's standing report parameters; every report that shows
"the first rows" takes ``limit`` (None returns every row).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import bank as ops
from tessera.operators.bundles import branch_bundles
from tessera.operators.duplicate_people import duplicate_people
from tessera.operators.graph import connected_components
from tessera.operators.release import customer_release
from tessera.sources.tables import read_table
from pyspark.sql import functions as F

# Date at which the standing age report is evaluated when none is given.
DEFAULT_AS_OF = dt.date(2020, 1, 1)


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def bank_income_band(spark, root, lo=60000, hi=70000, limit=5):
    """Customers whose income lies in [lo, hi], highest income first."""
    (c,) = _t(spark, root, "bank_customer")
    return ops.income_band(c, lo, hi, limit)


def bank_manager_pay_gap(spark, root, branches=("New York", "London", "Berlin"), limit=5):
    """Manager's salary minus each employee's at the named branches whose manager works there."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.manager_pay_gap(e, b, branches, limit)


def bank_income_above_any(spark, root, last_name="Butler", factor=2, limit=5):
    """Customers earning more than factor times the income of at least one customer with the surname."""
    (c,) = _t(spark, root, "bank_customer")
    return ops.income_above_any(c, last_name, factor, limit)


def bank_accounts_of_multi_branch_owners(spark, root, branches=("London", "Latveria"),
                                         income_over=90000, limit=5):
    """Every account of high earners who bank at all of the named branches."""
    c, o, a, b = _t(spark, root, "bank_customer", "bank_owns", "bank_account", "bank_branch")
    return ops.accounts_of_multi_branch_owners(c, o, a, b, branches, income_over, limit)


def bank_accounts_by_type(spark, root, types=("BUS", "SAV"), limit=5):
    """Owner, type and balance of every account of the chosen types, one row per owner."""
    c, o, a = _t(spark, root, "bank_customer", "bank_owns", "bank_account")
    return ops.accounts_by_type(c, o, a, types, limit)


def bank_large_accounts_by_manager(spark, root, first_name="Phillip", last_name="Edwards",
                                   balance_over=110000, limit=5):
    """Large accounts at branches managed by an employee of the given name."""
    a, b, e = _t(spark, root, "bank_account", "bank_branch", "bank_employee")
    return ops.large_accounts_by_manager(a, b, e, first_name, last_name, balance_over, limit)


def bank_exclusive_customers(spark, root, at="New York", not_at="London", exclude_co_owners=False,
                             limit=5):
    """Customers banking at one named branch and not at another."""
    o, a, b = _t(spark, root, "bank_owns", "bank_account", "bank_branch")
    return ops.exclusive_customers(o, a, b, at, not_at, exclude_co_owners, limit)


def bank_high_earners(spark, root, salary_over=70000, limit=5):
    """Well-paid employees with each branch they manage, or NULL."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.high_earners(e, b, salary_over, limit)


def bank_high_earners_lookup(spark, root, salary_over=70000, limit=5):
    """Well-paid employees with the single branch they manage; fails if a lookup is ambiguous."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.high_earners_lookup(e, b, salary_over, limit)


def bank_covers_branches_of(spark, root, first_name="Helen", last_name="Morgan", income_over=5000,
                            limit=5):
    """Customers holding accounts at every branch where the named customer holds accounts."""
    c, o, a = _t(spark, root, "bank_customer", "bank_owns", "bank_account")
    return ops.covers_branches_of(c, o, a, first_name, last_name, income_over, limit)


def bank_lowest_paid(spark, root, branch="London", limit=5):
    """Employees tied for the lowest salary at the named branch."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.lowest_paid(e, b, branch, limit)


def bank_branch_salary_stats(spark, root, limit=5):
    """Salary spread and mean salary of each staffed branch."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.branch_salary_stats(e, b, limit)


def bank_branch_headcount(spark, root, branch="New York"):
    """Employees and distinct surnames at the named branch."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.branch_headcount(e, b, branch)


def bank_branch_payroll(spark, root, branch="New York"):
    """Total salary paid at the named branch."""
    e, b = _t(spark, root, "bank_employee", "bank_branch")
    return ops.branch_payroll(e, b, branch)


def bank_customers_by_branch_count(spark, root, min_branches=4, max_branches=None, limit=5):
    """Customers with accounts at many different branches."""
    c, o, a = _t(spark, root, "bank_customer", "bank_owns", "bank_account")
    return ops.customers_by_branch_count(c, o, a, min_branches, max_branches, limit)


def bank_income_by_age(spark, root, as_of=DEFAULT_AS_OF, older_than=60, younger_than=20):
    """Mean income of the over-sixty and under-twenty cohorts as of a date."""
    (c,) = _t(spark, root, "bank_customer")
    return ops.income_by_age(c, as_of, older_than, younger_than)


def bank_avg_balance_by_surname(spark, root, pattern="S%e%", min_accounts=4, limit=5):
    """Mean balance of customers with many accounts whose surname matches a pattern."""
    c, o, a = _t(spark, root, "bank_customer", "bank_owns", "bank_account")
    return ops.avg_balance_by_surname(c, o, a, pattern, min_accounts, limit)


def bank_account_reconciliation(spark, root, branch="London", min_transactions=10, limit=5):
    """Transaction totals of busy accounts at a branch, and balance minus that total."""
    a, t, b = _t(spark, root, "bank_account", "bank_transactions", "bank_branch")
    return ops.account_reconciliation(a, t, b, branch, min_transactions, limit)


def bank_avg_transaction_by_type(spark, root, min_accounts=50, limit=5):
    """Mean transaction per branch name and account type, for branches with many accounts."""
    a, t, b = _t(spark, root, "bank_account", "bank_transactions", "bank_branch")
    return ops.avg_transaction_by_type(a, t, b, min_accounts, limit)


def bank_outlier_transactions(spark, root, factor=3, limit=5):
    """Transactions of accounts whose mean is at least factor times their type's mean."""
    a, t = _t(spark, root, "bank_account", "bank_transactions")
    return ops.outlier_transactions(a, t, factor, limit)


def bank_customer_portfolio(spark, root):
    """Per customer: accounts, branches, balances and transaction totals of what they own."""
    c, o, a, t = _t(spark, root, "bank_customer", "bank_owns", "bank_account", "bank_transactions")
    return ops.customer_portfolio(c, o, a, t)


def bank_branch_summary(spark, root):
    """Per branch: manager, staff, payroll, accounts and deposits."""
    b, e, a = _t(spark, root, "bank_branch", "bank_employee", "bank_account")
    return ops.branch_summary(b, e, a)


def bank_joint_accounts(spark, root):
    """Accounts with two or more owners, with their owner count."""
    o, a = _t(spark, root, "bank_owns", "bank_account")
    return ops.joint_accounts(o, a)


def bank_amount_quantiles(spark, root, accuracy=10000):
    """Approximate median and 90th percentile of transaction amounts per account type."""
    a, t = _t(spark, root, "bank_account", "bank_transactions")
    return ops.amount_quantiles(a, t, accuracy)


def co_owner_groups(owns: DataFrame) -> DataFrame:
    """Customers linked by chains of shared accounts share the group of the smallest customer_id.

    Each account contributes a star (every owner linked to the account's
    smallest owner) instead of all owner pairs, so a heavily shared account
    adds as many edges as it has owners.
    """
    pairs = owns.select("customer_id", "acc_number").where(
        F.col("customer_id").isNotNull() & F.col("acc_number").isNotNull())
    hub = pairs.groupBy("acc_number").agg(F.min("customer_id").alias("hub"))
    links = pairs.join(hub, "acc_number").select(F.col("customer_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(links, "a", "b")
    customers = pairs.select("customer_id").distinct()
    return customers.join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id"))


def bank_co_owner_groups(spark, root):
    """Customers grouped by chains of shared accounts."""
    (o,) = _t(spark, root, "bank_owns")
    return co_owner_groups(o)


BANK_TABLES = ("bank_customer", "bank_account", "bank_owns", "bank_transactions",
               "bank_employee", "bank_branch")


def bank_tables_validate(spark, root):
    """Problem rows of the six bank tables (duplicate or NULL keys, broken references)."""
    c, a, o, t, e, b = _t(spark, root, *BANK_TABLES)
    return ops.tables_problems(c, a, o, t, e, b)


_KEYS = {
    "bank_customer": ["customer_id"], "bank_account": ["acc_number"],
    "bank_owns": ["customer_id", "acc_number"], "bank_transactions": ["trans_number", "acc_number"],
    "bank_employee": ["sin"], "bank_branch": ["branch_number"],
}


def run_bank_tables_validate(spark, root: str, out: str) -> DataFrame:
    """Write the problem list to ``out/problems`` and the passing rows to ``out/<table>``.

    A row passes when its key is not NULL, not duplicated and all its
    references resolve.  Returns the problem list as read back from storage.
    """
    frames = dict(zip(BANK_TABLES, _t(spark, root, *BANK_TABLES)))
    problems = ops.tables_problems(*(frames[n] for n in BANK_TABLES))
    problems.write.mode("errorifexists").parquet(f"{out}/problems")
    stored = spark.read.parquet(f"{out}/problems")
    for name, df in frames.items():
        key = _KEYS[name]
        bad = stored.where((F.col("table_name") == name) & F.col("row_key").isNotNull()) \
            .select("row_key").distinct()
        keyed = df.withColumn("_key", F.concat_ws(":", *[F.col(k).cast("string") for k in key]))
        not_null = None
        for k in key:
            not_null = F.col(k).isNotNull() if not_null is None else (not_null & F.col(k).isNotNull())
        clean = keyed.where(not_null).join(bad, keyed["_key"] == bad["row_key"], "left_anti").drop("_key")
        clean.write.mode("errorifexists").parquet(f"{out}/{name}")
    return stored


def bank_dormant_accounts(spark, root):
    """Accounts with no transactions, with their owners and branch."""
    return ops.dormant_accounts(*_t(spark, root, "bank_account", "bank_transactions", "bank_owns",
                                    "bank_customer", "bank_branch"))


def bank_branch_ranking(spark, root):
    """Branches ranked by deposits, with payroll per employee."""
    b, e, a = _t(spark, root, "bank_branch", "bank_employee", "bank_account")
    return ops.branch_ranking(b, e, a)


def bank_account_statements(spark, root):
    """Each account's transactions with the running total and the balance after it."""
    return ops.account_statements(*_t(spark, root, "bank_account", "bank_transactions"))


def bank_duplicate_customers(spark, root):
    """Pairs of sign-ups that are more likely than not one person's, with that probability."""
    (signups,) = _t(spark, root, "bank_signups")
    return duplicate_people(signups)


def bank_branch_bundles(spark, root, min_share=0.002):
    """Sets of branches that at least ``min_share`` of the customers use together."""
    owns, account = _t(spark, root, "bank_owns", "bank_account")
    return branch_bundles(owns, account, min_share)


def bank_customer_release(spark, root, k=20):
    """Customer figures for outside analysts, in which at least ``k`` customers share each birth and income range."""
    return customer_release(*_t(spark, root, "bank_customer", "bank_owns", "bank_account"), k)
