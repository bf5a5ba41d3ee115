import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.operators.duplicate_people import LEVELS, comparable_forms, duplicate_people, learn_kinds
from tessera.plans.bank import bank_duplicate_customers

COLUMNS = ("signup_id long, first_name string, last_name string, birth_date date, street string, city string, "
           "phone string, email string, signed_up_on date")


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def plain_pairs(rows):
    """The same comparison for all pairs of forms, one after the other."""
    people = {}
    for r in rows:
        text = lambda x: (x or "").strip().lower() or None
        people[r.signup_id] = (text(r.first_name), text(r.last_name), r.birth_date, re.sub(r"\s", "", r.phone or "") or None,
                               text(r.email), re.sub(r"\s+\S+$", "", text(r.street) or "") or None, text(r.city))
    namesakes = Counter(p[1] for p in people.values())
    described = {}
    for a, b in combinations(sorted(people), 2):
        (f, l, d, p, e, s, c), (f2, l2, d2, p2, e2, s2, c2) = people[a], people[b]
        same = lambda *pairs: all(x is not None and x == y for x, y in pairs)
        initial = (f and f[0], f2 and f2[0])
        if not (same((p, p2)) or same((e, e2)) or same((d, d2), (l, l2), initial) or same((d, d2), (f, l2), (l, f2))
                or same((s, s2), (l, l2), initial)):
            continue
        known = lambda x, y, level: None if x is None or y is None else level
        swapped = same((f, l2), (l, f2)) and f != f2
        first = known(f, f2, 3 if f == f2 else 2 if f and f2 and initial[0] == initial[1] and (
            min(len(f.rstrip(".")), len(f2.rstrip("."))) == 1 or edits(f, f2) <= 2) else int(swapped))
        last = None if swapped else known(l, l2, 2 if l == l2 else int(bool(l and l2) and edits(l, l2) <= 2))
        birth = known(d, d2, 2 if d == d2 else int(bool(d and d2) and edits(str(d), str(d2)) <= 2))
        described[a, b] = (first, last, birth, known(p, p2, int(p == p2)), known(e, e2, int(e == e2)),
                           known(s, s2, int(s == s2 and (c == c2 or None in (c, c2)))))
    shares, odds = learn_kinds(sorted(Counter(described.values()).items(), key=str))
    shared = [namesakes[people[a][1]] for (a, _), levels in described.items() if levels[1] == 2]
    found = {}
    for (a, b), levels in described.items():
        likely = list(shares)
        for field, level in zip(LEVELS, levels):
            if level is not None:
                likely = [x * odds[field][k][level] for k, x in enumerate(likely)]
        if levels[1] == 2:
            likely[2] *= namesakes[people[a][1]] * len(shared) / sum(shared)
        if likely[0] / sum(likely) > 0.5:
            found[a, b] = likely[0] / sum(likely)
    return found


def test_pairs_equal_a_plain_comparison_of_all(spark, sf0001):
    signups = spark.read.parquet(f"{sf0001}/bank_signups.parquet")
    first = comparable_forms(signups).groupBy("first", "last", "birth", "phone", "email", "street", "city").agg(F.min("id").alias("signup_id"))
    signups = signups.join(first.select("signup_id"), "signup_id")  # no two forms alike in every field
    rows, wanted = duplicate_people(signups).collect(), plain_pairs(signups.collect())
    assert len(rows) == len(wanted) > 30
    assert {(r.id_a, r.id_b): pytest.approx(r.match_probability, abs=1e-9) for r in rows} == wanted


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_people_are_found_and_households_left_alone(spark, table, request):
    root = request.getfixturevalue(table)
    found = {(r.id_a, r.id_b) for r in bank_duplicate_customers(spark, root).collect()}
    clean = lambda x: re.sub(r"\s", "", x or "").lower() or None
    people = {r.signup_id: (r.birth_date, clean(r.phone), clean(r.email), (clean(r.first_name) or "?")[0])
              for r in spark.read.parquet(f"{root}/bank_signups.parquet").collect()}
    agree = lambda a, b: sum(x is not None and x == y for x, y in zip(people[a][:3], people[b][:3]))
    pairs = list(combinations(sorted(people), 2))
    alike = [x for x in pairs if agree(*x) >= 2 and people[x[0]][3] == people[x[1]][3]]
    others = [x for x in pairs if people[x[0]][1] and people[x[0]][1] == people[x[1]][1] and people[x[0]][3] != people[x[1]][3]]
    assert len(found.intersection(alike)) >= 0.9 * len(alike) > 50
    assert len(found.intersection(others)) <= 0.05 * len(others)
    assert sum(agree(*x) == 0 for x in found) <= 0.1 * len(found)


def test_copies_common_phones_and_rare_surnames(spark):
    # people made up for the test
    day = date(1980, 1, 1)
    rows = [(i, "Ann", "Copy", day, "1 Elm St", "Ash", "0501", "ann@mail.test", day) for i in range(70)]
    rows += [(100 + i, f"{chr(97 + i % 26)}{i}", f"name{i}", date(1950, 1 + i % 12, 1 + i % 28), None, None, "0000", None, day)
             for i in range(80)]
    for at, surname in ((300, "rare"), (310, "usual")):
        rows += [(at, "Eve", surname, date(1970, 5, 5), None, None, None, None, day),
                 (at + 1, "Eve", surname, date(1970, 5, 5), None, None, None, None, day)]
        rows[-1] = (at + 1, "Eva", *rows[-1][2:])
    rows += [(400 + i, f"{chr(97 + i)}x", "usual", date(1940 + i, 1, 1), None, None, None, None, day) for i in range(20)]
    rows += [(900, None, None, None, None, None, None, None, day), (901, "", " ", None, "", "", " ", "", day)]
    found = {(r.id_a, r.id_b): r.match_probability for r in duplicate_people(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert {x for x in found if x[1] < 100} == set(combinations(range(70), 2))
    assert not any(100 <= a < 300 or a >= 400 for a, _ in found)
    assert found[300, 301] > found[310, 311] > 0.5


def test_empty_table(spark):
    assert duplicate_people(spark.createDataFrame([], COLUMNS)).count() == 0
