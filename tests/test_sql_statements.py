"""Every job that has a SQL statement beside it returns the same rows as DuckDB running it."""

import duckdb
import pytest

from conftest import canon
from tessera.plans import bank, catalog, flights, sql_statement, sql_statement_jobs
from tessera.streaming import jobs as streams

TABLES = ["bank_branch", "bank_employee", "bank_customer", "bank_account", "bank_owns",
          "bank_transactions", "flights", "books", "ratings", "book_changes", "book_votes",
          "book_documents"]


def job(name):
    for mod in (bank, flights, catalog, streams):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sql_statement_jobs())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, name, which):
    root = request.getfixturevalue(which)
    sql = sql_statement(name)
    try:
        expected = canon(duck(root, sql))
    except duckdb.Error:
        with pytest.raises(Exception):
            job(name)(spark, root).collect()
        return
    got = canon(job(name)(spark, root).collect())
    assert got == expected


def without_windows(sql):
    """The statement with every ``OVER (...)`` clause cut out."""
    out, i = [], 0
    while True:
        j = sql.find("OVER (", i)
        if j < 0:
            return "".join(out) + sql[i:]
        out.append(sql[i:j])
        depth, k = 0, j + 5
        while True:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            k += 1
            if depth == 0:
                break
        i = k


def final_order(sql):
    """True when the outermost query (parenthesis depth 0, outside CTE bodies) sorts its rows."""
    text, depth = without_windows(sql), 0
    for i, ch in enumerate(text):
        depth += {"(": 1, ")": -1}.get(ch, 0)
        if depth == 0 and text.startswith("ORDER BY", i):
            return True
    return False


@pytest.mark.parametrize("name", [n for n in sql_statement_jobs()
                                  if final_order(sql_statement(n)) and n != "bank_high_earners_lookup"])
def test_order_matches_sql_statement(spark, sf001, name):
    expected = duck(sf001, sql_statement(name))
    got = job(name)(spark, sf001).collect()
    from conftest import ordered
    # rows that tie on every sort key are identical, so the full row order must agree
    assert ordered(got) == ordered(expected)
