from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tessera.operators.catalog_reports import similar_titles
from tessera.operators.similar_text import similar_texts
from tessera.plans.catalog import catalog_similar_titles


def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_pairs_equal_a_comparison_of_all(spark, max_edits):
    rng = np.random.default_rng(max_edits)
    texts = {"", "😀é", "x" * 40}
    while len(texts) < 300:
        text = list("".join(rng.choice(list("abé😀 "), rng.integers(0, 14))))
        texts.add("".join(text))
        for _ in range(int(rng.integers(0, max_edits + 2))):  # misspell it
            at = int(rng.integers(0, len(text) + 1))
            text[at:at + int(rng.integers(0, 2))] = rng.choice(list("ab"), int(rng.integers(0, 2)))
        texts.add("".join(text))
    texts = sorted(texts)
    rows = similar_texts(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), max_edits).collect()
    wanted = {(i, j): e for i, j in combinations(range(len(texts)), 2)
              if abs(len(texts[i]) - len(texts[j])) <= max_edits and (e := edits(texts[i], texts[j])) <= max_edits}
    assert {(r.id_a, r.id_b): r.edits for r in rows} == wanted and len(rows) == len(wanted)


def test_titles_of_the_catalog(spark, sf0001, odd):
    for root in (sf0001, odd):
        books = [r.title for r in spark.read.parquet(f"{root}/books.parquet").select("title").collect()]
        count = Counter(t.strip().lower() for t in books if t and t.strip())
        wanted = sorted((*sorted((a, b), key=str.encode), e, *(count[t] for t in sorted((a, b), key=str.encode)))
                        for a, b in combinations(count, 2) if abs(len(a) - len(b)) <= 2 and (e := edits(a, b)) <= 2)
        assert sorted(map(tuple, catalog_similar_titles(spark, root).collect())) == wanted


def test_case_and_outer_blanks_do_not_count(spark):
    books = spark.createDataFrame([(1, " Moby Dick"), (2, "MOBY DICK "), (3, "mobi dik"), (4, None), (5, " "), (6, "Mo")],
                                  "id long, title string")
    assert [tuple(r) for r in similar_titles(books).collect()] == [("mobi dik", "moby dick", 2, 1, 2)]
    assert similar_titles(books.where("false")).count() == 0
