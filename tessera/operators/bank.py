"""Retail-bank reports over customers, accounts, ownership, transactions, staff and branches.

Each report is a function of DataFrames.  Branch-name filters are applied to
the branch table first (a few dozen rows), so the large tables only ever meet a
small, already-filtered dimension; aggregation happens before joins wherever the
result allows, so every shuffle carries partial aggregates rather than raw rows.
Reports that the bank reads as "first five" take ``limit`` (``None`` = all rows)
and sort with explicit tie-breakers so the rows kept are determined.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import exact_mean, mean_from_parts, money_sum
from tessera.operators.relational import broadcast_if_small, top_k
from tessera.operators.scan import DEFAULT_CHUNK, running_sum
from tessera.schemas import TOTAL_MONEY


def _branches_named(branch: DataFrame, names: Sequence[str] | str) -> DataFrame:
    names = [names] if isinstance(names, str) else list(names)
    return branch.where(F.col("branch_name").isin(names))


def income_band(customer: DataFrame, lo=60000, hi=70000, limit: int | None = 5) -> DataFrame:
    """Customers with ``lo <= income <= hi``, highest income first."""
    out = customer.where(F.col("income").between(lo, hi)).select("first_name", "last_name", "income")
    return top_k(out, [F.col("income").desc(), F.col("last_name").asc_nulls_first(),
                       F.col("first_name").asc_nulls_first()], limit)


def manager_pay_gap(employee: DataFrame, branch: DataFrame,
                    branches: Sequence[str] = ("New York", "London", "Berlin"),
                    limit: int | None = 5) -> DataFrame:
    """Manager's salary minus each employee's, for branches whose manager works there."""
    mgr = employee.select(F.col("sin").alias("manager_sin"), F.col("branch_number"),
                          F.col("salary").alias("manager_salary"))
    managed = _branches_named(branch, branches).join(mgr, ["manager_sin", "branch_number"])
    out = employee.join(managed.select("branch_number", "branch_name", "manager_salary"),
                        "branch_number").select(
        "sin", "branch_name", "salary",
        (F.col("manager_salary") - F.col("salary")).cast(TOTAL_MONEY).alias("salary_gap"))
    return top_k(out, [F.col("salary_gap").asc_nulls_first(), F.col("sin")], limit)


def _exact(factor) -> F.Column:
    """A number as an exact decimal, so that ``1.15`` times 100 is 115 and not a little less."""
    return F.lit(Decimal(str(factor)))


def income_above_any(customer: DataFrame, last_name: str = "Butler", factor=2,
                     limit: int | None = 5) -> DataFrame:
    """Customers earning strictly more than ``factor`` times at least one peer's income."""
    peers = customer.where((F.col("last_name") == last_name) & F.col("income").isNotNull())
    # "> ANY" is "> smallest"; with no peers the minimum is NULL and nobody qualifies.
    threshold = peers.agg(F.min(F.col("income") * _exact(factor))).scalar()
    out = customer.where(F.col("income") > threshold).select("first_name", "last_name", "income")
    return top_k(out, [F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(),
                       F.col("income")], limit)


def accounts_of_multi_branch_owners(customer: DataFrame, owns: DataFrame, account: DataFrame,
                                    branch: DataFrame,
                                    branches: Sequence[str] = ("London", "Latveria"),
                                    income_over=90000, limit: int | None = 5) -> DataFrame:
    """All accounts of high earners who own an account at every listed branch name."""
    wanted = sorted(set(branches))
    rich = customer.where(F.col("income") > income_over).select("customer_id", "income")
    holdings = owns.join(account.select("acc_number", "branch_number"), "acc_number")
    at_listed = (holdings.join(_branches_named(branch, wanted).select("branch_number", "branch_name"),
                               "branch_number")
                 .groupBy("customer_id")
                 .agg(F.count_distinct("branch_name").alias("n_names"))
                 .where(F.col("n_names") == len(wanted)))
    qualified = rich.join(at_listed.select("customer_id"), "customer_id", "left_semi")
    out = qualified.join(holdings, "customer_id").select(
        "customer_id", "income", "acc_number", "branch_number")
    return top_k(out, [F.col("customer_id"), F.col("acc_number")], limit)


def accounts_by_type(customer: DataFrame, owns: DataFrame, account: DataFrame,
                     types: Sequence[str] = ("BUS", "SAV"), limit: int | None = 5) -> DataFrame:
    """One row per owner of each account of the chosen types (exact type match)."""
    acc = account.where(F.col("acc_type").isin(list(types)))
    out = (owns.join(customer.select("customer_id"), "customer_id", "left_semi")
           .join(acc, "acc_number")
           .select("customer_id", "acc_type", "acc_number", "balance"))
    return top_k(out, [F.col("customer_id"), F.col("acc_type"), F.col("acc_number")], limit)


def large_accounts_by_manager(account: DataFrame, branch: DataFrame, employee: DataFrame,
                              first_name: str = "Phillip", last_name: str = "Edwards",
                              balance_over=110000, limit: int | None = 5) -> DataFrame:
    """Large accounts at branches managed by an employee with the given names."""
    managers = employee.where((F.col("first_name") == first_name) & (F.col("last_name") == last_name))
    # few branches hold all accounts, so accounts stay where they are and the branches travel
    managed = branch.join(managers.select(F.col("sin").alias("manager_sin")), "manager_sin").select(
        "branch_number", "branch_name")
    out = (account.where(F.col("balance") > balance_over)
           .join(broadcast_if_small(managed, branch), "branch_number")
           .select("branch_name", "acc_number", "balance"))
    return top_k(out, [F.col("acc_number")], limit)


def exclusive_customers(owns: DataFrame, account: DataFrame, branch: DataFrame,
                        at: str = "New York", not_at: str = "London",
                        exclude_co_owners: bool = False, limit: int | None = 5) -> DataFrame:
    """Customers owning an account at branch ``at`` and none at branch ``not_at``.

    With ``exclude_co_owners`` a customer is also dropped when they share any
    account with a ``not_at`` customer.  That rule uses two semi joins (the
    accounts of ``not_at`` customers, then those accounts' owners) instead of
    listing every pair of co-owners.
    """
    def owners_at(name: str) -> DataFrame:
        accs = account.join(_branches_named(branch, name).select("branch_number"),
                            "branch_number", "left_semi").select("acc_number")
        return owns.join(accs, "acc_number", "left_semi").select("customer_id")

    excluded = owners_at(not_at)
    if exclude_co_owners:
        their_accounts = owns.join(excluded, "customer_id", "left_semi").select("acc_number")
        excluded = owns.join(their_accounts, "acc_number", "left_semi").select("customer_id")
    out = owners_at(at).distinct().join(excluded, "customer_id", "left_anti")
    return top_k(out, [F.col("customer_id")], limit)


def high_earners(employee: DataFrame, branch: DataFrame, salary_over=70000,
                 limit: int | None = 5) -> DataFrame:
    """Well-paid employees with each branch they manage, or one row with NULL."""
    rich = employee.where(F.col("salary") > salary_over)
    out = rich.join(branch.select(F.col("manager_sin").alias("sin"), "branch_name"), "sin", "left") \
        .select("sin", "first_name", "last_name", "salary", "branch_name")
    return top_k(out, [F.col("branch_name").desc_nulls_last(), F.col("sin")], limit)


def high_earners_lookup(employee: DataFrame, branch: DataFrame, salary_over=70000,
                        limit: int | None = 5) -> DataFrame:
    """As :func:`high_earners`, but the managed branch is a single-valued lookup.

    One row per employee.  If a qualifying employee manages two or more
    branches the lookup is ambiguous and the job fails with an error.  The
    lookup table is aggregated per manager first, so the check costs one
    aggregation and one join rather than a subquery per row.
    """
    per_manager = branch.where(F.col("manager_sin").isNotNull()).groupBy(
        F.col("manager_sin").alias("sin")).agg(
        F.count(F.lit(1)).alias("n_branches"), F.first("branch_name").alias("managed_name"))
    rich = employee.where(F.col("salary") > salary_over)
    # the check is a filter, so it runs even if the result's columns are not read
    single = F.when(
        F.col("n_branches") > 1,
        F.raise_error(F.concat(F.lit("employee "), F.col("sin").cast("string"),
                               F.lit(" manages more than one branch"))).cast("boolean"),
    ).otherwise(F.lit(True))
    out = rich.join(per_manager, "sin", "left").where(single).select(
        "sin", "first_name", "last_name", "salary", F.col("managed_name").alias("branch_name"))
    return top_k(out, [F.col("branch_name").desc_nulls_last(), F.col("sin")], limit)


def covers_branches_of(customer: DataFrame, owns: DataFrame, account: DataFrame,
                       first_name: str = "Helen", last_name: str = "Morgan",
                       income_over=5000, limit: int | None = 5) -> DataFrame:
    """Customers holding accounts at every branch where the named customer(s) hold accounts.

    Relational division by counting: keep each customer's branches that lie in
    the divisor, count them, and compare with the divisor's size.  An empty
    divisor gives no rows.
    """
    holdings = owns.join(account.select("acc_number", "branch_number"), "acc_number")
    named = customer.where((F.col("first_name") == first_name) & (F.col("last_name") == last_name))
    divisor = holdings.join(named.select("customer_id"), "customer_id", "left_semi") \
        .select("branch_number").distinct()
    divisor_size = divisor.agg(F.count(F.lit(1))).scalar()
    covering = (holdings.join(divisor, "branch_number", "left_semi")
                .groupBy("customer_id").agg(F.count_distinct("branch_number").alias("n"))
                .where(F.col("n") == divisor_size))
    out = customer.where(F.col("income") > income_over).join(
        covering.select("customer_id"), "customer_id", "left_semi"
    ).select("customer_id", "first_name", "last_name", "income")
    return top_k(out, [F.col("income").desc(), F.col("customer_id")], limit)


def lowest_paid(employee: DataFrame, branch: DataFrame, branch_name: str = "London",
                limit: int | None = 5) -> DataFrame:
    """Employees whose salary is <= every salary at the named branch(es).

    SQL ``<= ALL`` semantics: a NULL salary in the set makes every comparison
    unknown, so nobody is returned; an empty set returns nobody here because
    there is no employee to return.
    """
    staff = employee.join(_branches_named(branch, branch_name).select("branch_number"),
                          "branch_number", "left_semi")
    stats = staff.agg(F.min("salary").alias("lo"), F.count_if(F.col("salary").isNull()).alias("n_null"))
    lo = stats.select("lo").scalar()
    n_null = stats.select("n_null").scalar()
    out = staff.where((n_null == 0) & (F.col("salary") <= lo)) \
        .select("sin", "first_name", "last_name", "salary")
    return top_k(out, [F.col("sin")], limit)


def branch_salary_stats(employee: DataFrame, branch: DataFrame, limit: int | None = 5) -> DataFrame:
    """Salary spread and mean salary of each staffed branch."""
    per_branch = employee.where(F.col("branch_number").isNotNull()).groupBy("branch_number").agg(
        (F.max("salary") - F.min("salary")).cast(TOTAL_MONEY).alias("salary_gap"),
        exact_mean("salary").alias("avg_salary"))
    out = per_branch.join(branch.select("branch_number", "branch_name"), "branch_number")
    return top_k(out, [F.col("branch_name"), F.col("branch_number")], limit).select(
        "branch_name", "salary_gap", "avg_salary")


def branch_headcount(employee: DataFrame, branch: DataFrame, branch_name: str = "New York") -> DataFrame:
    """Employees and distinct surnames at the named branch(es); one row, zeros if none."""
    staff = employee.join(_branches_named(branch, branch_name).select("branch_number"),
                          "branch_number", "left_semi")
    return staff.agg(F.count(F.lit(1)).alias("n_employees"),
                     F.count_distinct("last_name").alias("n_last_names"))


def branch_payroll(employee: DataFrame, branch: DataFrame, branch_name: str = "New York") -> DataFrame:
    """Total salary at the named branch(es); NULL when nobody (or no salary) is there."""
    staff = employee.join(_branches_named(branch, branch_name).select("branch_number"),
                          "branch_number", "left_semi")
    return staff.agg(money_sum("salary").alias("total_salary"))


def _branch_count_per_customer(owns: DataFrame, account: DataFrame) -> DataFrame:
    return (owns.join(account.select("acc_number", "branch_number"), "acc_number")
            .groupBy("customer_id").agg(F.count_distinct("branch_number").alias("n_branches")))


def customers_by_branch_count(customer: DataFrame, owns: DataFrame, account: DataFrame,
                              min_branches: int = 4, max_branches: int | None = None,
                              limit: int | None = 5) -> DataFrame:
    """Customers with accounts at between ``min_branches`` and ``max_branches`` branches."""
    counts = _branch_count_per_customer(owns, account)
    held = F.coalesce("n_branches", F.lit(0))
    cond = held >= min_branches
    if max_branches is not None:
        cond = cond & (held <= max_branches)
    out = customer.join(counts, "customer_id", "left").where(cond) \
        .select("customer_id", "first_name", "last_name")
    return top_k(out, [F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first(),
                       F.col("customer_id")], limit)


def completed_years(born, as_of) -> F.Column:
    """Whole years from ``born`` to ``as_of``; a 29 February birthday is reached on 1 March."""
    not_yet = (F.month(as_of) < F.month(born)) | (
        (F.month(as_of) == F.month(born)) & (F.dayofmonth(as_of) < F.dayofmonth(born)))
    return F.year(as_of) - F.year(born) - F.when(not_yet, 1).otherwise(0)


def income_by_age(customer: DataFrame, as_of, older_than: int = 60, younger_than: int = 20) -> DataFrame:
    """Mean income of the two age cohorts side by side, in one scan.

    No row when either cohort is empty.
    """
    as_of_col = F.lit(as_of).cast("date") if not isinstance(as_of, F.Column) else as_of
    age = completed_years(F.col("birth_date"), as_of_col)
    old, young = age > older_than, age < younger_than
    agg = customer.agg(
        F.count_if(old).alias("n_old"), F.count_if(young).alias("n_young"),
        exact_mean(F.when(old, F.col("income"))).alias("over_sixty_avg_income"),
        exact_mean(F.when(young, F.col("income"))).alias("under_twenty_avg_income"))
    return agg.where((F.col("n_old") > 0) & (F.col("n_young") > 0)).select(
        "over_sixty_avg_income", "under_twenty_avg_income")


def avg_balance_by_surname(customer: DataFrame, owns: DataFrame, account: DataFrame,
                           pattern: str = "S%e%", min_accounts: int = 4,
                           limit: int | None = 5) -> DataFrame:
    """Mean balance of customers whose surname matches ``pattern`` (case ignored) with many accounts."""
    matching = customer.where(F.col("last_name").ilike(pattern))
    per_customer = (owns.join(matching.select("customer_id"), "customer_id", "left_semi")
                    .join(account.select("acc_number", "balance"), "acc_number")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), exact_mean("balance").alias("avg_balance")))
    many = F.coalesce("n", F.lit(0)) >= min_accounts
    out = matching.join(per_customer, "customer_id", "left").where(many).select(
        "customer_id", "last_name", "first_name", "income", "avg_balance")
    return top_k(out, [F.col("customer_id")], limit)


def account_reconciliation(account: DataFrame, transactions: DataFrame, branch: DataFrame,
                           branch_name: str = "London", min_transactions: int = 10,
                           limit: int | None = 5) -> DataFrame:
    """Transaction total of each busy account at the branch, and balance minus that total."""
    accs = account.join(_branches_named(branch, branch_name).select("branch_number"),
                        "branch_number", "left_semi").select("acc_number", "balance")
    # summed per account before the join, so a busy account's transactions never meet in one task
    totals = transactions.groupBy("acc_number").agg(
        F.count(F.lit(1)).alias("n"), money_sum("amount").alias("tot_amount"))
    busy = F.coalesce("n", F.lit(0)) >= min_transactions
    out = accs.join(totals, "acc_number", "left").where(busy).select(
        "acc_number", "balance", "tot_amount",
        (F.col("balance") - F.col("tot_amount")).cast(TOTAL_MONEY).alias("cur_balance"))
    return top_k(out, [F.col("tot_amount").asc_nulls_first(), F.col("acc_number")], limit)


def account_statements(account: DataFrame, transactions: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Every transaction of the known accounts with the running total and what it leaves of the balance."""
    summed = running_sum(transactions.select("acc_number", "trans_number", "amount"),
                         "acc_number", "trans_number", "amount", "total", chunk_width)
    return summed.join(account.select("acc_number", "balance"), "acc_number").select(
        "acc_number", "trans_number", "amount", F.col("total").cast(TOTAL_MONEY).alias("tot_amount"),
        (F.col("balance") - F.col("total")).cast(TOTAL_MONEY).alias("cur_balance"))


def avg_transaction_by_type(account: DataFrame, transactions: DataFrame, branch: DataFrame,
                            min_accounts: int = 50, limit: int | None = 5) -> DataFrame:
    """Mean transaction per branch name and account type, for branches with many accounts."""
    large = account.groupBy("branch_number").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_accounts).select("branch_number")
    named = branch.select("branch_number", "branch_name").join(large, "branch_number", "left_semi")
    accs = (account.join(broadcast_if_small(named, branch), "branch_number")
            .select("acc_number", "branch_name", "acc_type"))
    # Pre-aggregate per account so the grouping by (branch_name, acc_type) -- a
    # handful of hot keys -- only merges one partial row per account.
    per_account = transactions.groupBy("acc_number").agg(
        F.sum("amount").alias("s"), F.count("amount").alias("c"))
    out = (per_account.join(accs, "acc_number")
           .groupBy("branch_name", "acc_type")
           .agg(mean_from_parts(F.sum("s"), F.sum("c")).alias("avg_amount")))
    return top_k(out, [F.col("branch_name").asc_nulls_first(), F.col("acc_type").asc_nulls_first()],
                 limit)


def outlier_transactions(account: DataFrame, transactions: DataFrame, factor=3,
                         limit: int | None = 5) -> DataFrame:
    """Every transaction of accounts whose mean is at least ``factor`` times their type's mean.

    Per-account sums and counts are computed once; the type means re-aggregate
    those partials (a few rows per type).  The comparison cross-multiplies the
    exact decimal sums by the counts, so the boundary case is decided exactly.
    """
    per_account = (transactions.groupBy("acc_number")
                   .agg(F.sum("amount").alias("s"), F.count("amount").alias("c"))
                   .join(account.where(F.col("acc_type").isNotNull()).select("acc_number", "acc_type"),
                         "acc_number"))
    per_type = per_account.groupBy("acc_type").agg(F.sum("s").alias("ts"), F.sum("c").alias("tc"))
    types = account.select("acc_type").distinct()
    qualifying = per_account.join(broadcast_if_small(per_type, types), "acc_type").where(
        (F.col("c") > 0) & (F.col("tc") > 0)
        & (F.col("s") * F.col("tc") >= _exact(factor) * F.col("ts") * F.col("c"))
    ).select("acc_number", "acc_type")
    out = transactions.join(qualifying, "acc_number").select(
        "acc_type", "acc_number", "trans_number", "amount")
    return top_k(out, [F.col("acc_type"), F.col("acc_number"), F.col("trans_number")], limit)


def dormant_accounts(account: DataFrame, transactions: DataFrame, owns: DataFrame,
                     customer: DataFrame, branch: DataFrame) -> DataFrame:
    """Accounts without any transaction, one row per owner (NULL if there is none), with their branch."""
    used = transactions.select("acc_number").distinct()
    return (account.join(used, "acc_number", "left_anti")
            .join(owns, "acc_number", "left")
            .join(customer.select("customer_id", "first_name", "last_name"), "customer_id", "left")
            .join(branch.select("branch_number", "branch_name"), "branch_number", "left")
            .select("acc_number", "customer_id", "first_name", "last_name", "acc_type", "balance",
                    "branch_number", "branch_name"))


# ---------------------------------------------------------------------------
# Whole-bank summaries


def customer_portfolio(customer: DataFrame, owns: DataFrame, account: DataFrame,
                       transactions: DataFrame) -> DataFrame:
    """Per customer: accounts, branches, balances and transaction totals over what they own.

    Transactions are summed per account before meeting the ownership table, so
    a joint account's totals are counted in full for each owner without ever
    replicating raw transaction rows.
    """
    tx = transactions.groupBy("acc_number").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("amount").alias("tx_sum"))
    # (customer_id, acc_number) is the ownership key, so each pair is one account held once
    held = (owns.select("customer_id", "acc_number")
            .join(account.select("acc_number", "branch_number", "balance"), "acc_number")
            .join(tx, "acc_number", "left"))
    per_customer = held.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_distinct("branch_number").alias("n_branches"),
        money_sum("balance").alias("total_balance"),
        F.coalesce(F.sum("n_tx"), F.lit(0)).cast("bigint").alias("n_transactions"),
        money_sum("tx_sum").alias("total_amount"))
    return customer.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"),
        F.coalesce("n_branches", F.lit(0)).cast("bigint").alias("n_branches"),
        "total_balance",
        F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
        "total_amount")


def branch_summary(branch: DataFrame, employee: DataFrame, account: DataFrame) -> DataFrame:
    """One row per branch: manager's name, staff count and payroll, account count and deposits."""
    staff = employee.groupBy("branch_number").agg(
        F.count(F.lit(1)).alias("n_employees"), money_sum("salary").alias("total_salary"))
    accs = account.groupBy("branch_number").agg(
        F.count(F.lit(1)).alias("n_accounts"), money_sum("balance").alias("total_balance"))
    managers = employee.select(F.col("sin").alias("manager_sin"),
                               F.col("first_name").alias("manager_first_name"),
                               F.col("last_name").alias("manager_last_name"))
    return (branch.join(managers, "manager_sin", "left")
            .join(staff, "branch_number", "left")
            .join(accs, "branch_number", "left")
            .select("branch_number", "branch_name", "manager_first_name", "manager_last_name",
                    F.coalesce("n_employees", F.lit(0)).cast("bigint").alias("n_employees"),
                    "total_salary",
                    F.coalesce("n_accounts", F.lit(0)).cast("bigint").alias("n_accounts"),
                    "total_balance"))


def branch_ranking(branch: DataFrame, employee: DataFrame, account: DataFrame) -> DataFrame:
    """Branches ranked by deposits (1 = largest; ties share a rank), with payroll per employee.

    The ranking window runs over the per-branch summary, one row per branch,
    so it never sees account or employee rows.
    """
    summary = branch_summary(branch, employee, account)
    by_deposits = Window.orderBy(F.col("total_balance").desc_nulls_last())
    return summary.select(
        "branch_number", "branch_name", "n_accounts", "total_balance",
        F.dense_rank().over(by_deposits).cast("bigint").alias("deposit_rank"),
        F.when(F.col("n_employees") > 0,
               F.col("total_salary").cast("double") / F.col("n_employees")).alias("payroll_per_employee"))


def joint_accounts(owns: DataFrame, account: DataFrame) -> DataFrame:
    """Accounts with two or more distinct owners, with their owner count, type and branch.

    (customer_id, acc_number) is the ownership key, so counting rows per account
    counts distinct owners without a second aggregation stage.
    """
    counted = owns.groupBy("acc_number").agg(F.count(F.lit(1)).alias("n_owners")) \
        .where(F.col("n_owners") >= 2)
    return counted.join(account.select("acc_number", "acc_type", "branch_number"), "acc_number", "left") \
        .select("acc_number", "n_owners", "acc_type", "branch_number")


def amount_quantiles(account: DataFrame, transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of transaction amounts per account type.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot type is
    summarised map-side and never gathered into one task; its rank error is at
    most ``n / accuracy``.
    """
    amounts = transactions.where(F.col("amount").isNotNull()).join(
        account.select("acc_number", "acc_type"), "acc_number")
    return amounts.groupBy("acc_type").agg(
        F.count(F.lit(1)).alias("n_amounts"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50_amount"),
        F.percentile_approx("amount", 0.9, accuracy).alias("p90_amount"))


# ---------------------------------------------------------------------------
# Integrity checks


def _key_text(*cols: str) -> F.Column:
    text = F.concat_ws(":", *[F.col(c).cast("string") for c in cols])
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else (any_null | F.col(c).isNull())
    return F.when(~any_null, text)


def tables_problems(customer: DataFrame, account: DataFrame, owns: DataFrame,
                    transactions: DataFrame, employee: DataFrame, branch: DataFrame) -> DataFrame:
    """Rows breaking keys or references in the six bank tables.

    One row per (table_name, row_key, problem): duplicate keys (once per key),
    NULL keys, and references to a missing customer, account, branch or manager.

    Each table is grouped by its key once; that aggregate yields both key
    problems and, being one row per distinct key, is what the reference
    checks join against, so no table is read more than twice.
    """
    def rows(df: DataFrame, table: str, key: list[str], problem: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), _key_text(*key).alias("row_key"),
                         F.lit(problem).alias("problem"))

    def all_set(key: list[str]):
        cond = None
        for c in key:
            cond = F.col(c).isNotNull() if cond is None else (cond & F.col(c).isNotNull())
        return cond

    keys = {
        "bank_customer": (customer, ["customer_id"]),
        "bank_account": (account, ["acc_number"]),
        "bank_owns": (owns, ["customer_id", "acc_number"]),
        "bank_transactions": (transactions, ["trans_number", "acc_number"]),
        "bank_employee": (employee, ["sin"]),
        "bank_branch": (branch, ["branch_number"]),
    }
    grouped = {t: (df.groupBy(*k).agg(F.count(F.lit(1)).alias("n")), k) for t, (df, k) in keys.items()}
    parts = []
    for table, (g, key) in grouped.items():
        parts.append(rows(g.where(all_set(key) & (F.col("n") > 1)), table, key, "duplicate_key"))
        parts.append(rows(g.where(~all_set(key)).limit(1), table, key, "null_key"))

    def ids(table: str, name: str | None = None) -> DataFrame:
        g, key = grouped[table]
        return g.where(F.col(key[0]).isNotNull()).select(F.col(key[0]).alias(name or key[0]))

    owns_keys, owns_key = grouped["bank_owns"]
    parts.append(rows(owns_keys.where(F.col("customer_id").isNotNull())
                      .join(ids("bank_customer"), "customer_id", "left_anti"),
                      "bank_owns", owns_key, "missing_customer"))
    parts.append(rows(owns_keys.where(F.col("acc_number").isNotNull())
                      .join(ids("bank_account"), "acc_number", "left_anti"),
                      "bank_owns", owns_key, "missing_account"))
    tx_keys, tx_key = grouped["bank_transactions"]
    parts.append(rows(tx_keys.where(F.col("acc_number").isNotNull())
                      .join(ids("bank_account"), "acc_number", "left_anti"),
                      "bank_transactions", tx_key, "missing_account"))
    parts.append(rows(account.select("acc_number", "branch_number").where(F.col("branch_number").isNotNull())
                      .join(ids("bank_branch"), "branch_number", "left_anti"),
                      "bank_account", ["acc_number"], "missing_branch"))
    parts.append(rows(employee.select("sin", "branch_number").where(F.col("branch_number").isNotNull())
                      .join(ids("bank_branch"), "branch_number", "left_anti"),
                      "bank_employee", ["sin"], "missing_branch"))
    parts.append(rows(branch.select("branch_number", "manager_sin").where(F.col("manager_sin").isNotNull())
                      .join(ids("bank_employee", "manager_sin"), "manager_sin", "left_anti"),
                      "bank_branch", ["branch_number"], "missing_manager"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
