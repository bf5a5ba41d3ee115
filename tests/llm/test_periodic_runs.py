import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words):
    """Every stretch in which words ``q`` apart are equal, tried for each ``q``."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and j > i:
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)), max_size=6))
def test_runs_equal_a_plain_search(parts):
    words = np.array([w for pattern, times in parts for w in pattern * times], np.int64)
    assert find_runs(words) == plain_runs(words.tolist())


def test_texts_are_collapsed_each_on_its_own(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \n ", "a a a a a", "a a a a a a", "a  a  a \x0ba \x1f a  a  a  a  a  a ",
             "x " + "to be or " * 5 + "to be", "na " * 9 + "b " + "na " * 9, "é 漢字\n" * 40, "same same same", "same same same",
             "ab " * 30_000, "w" * 50_000, *(" ".join(rng.choice(["a", "b"], 300)) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    docs = docs.union(docs.where("doc_id = 7"))
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row.doc_id != 11:
            assert ([tuple(r) for r in row.runs], row.collapsed_text) == plain_collapse(texts[row.doc_id]), row.doc_id
        else:
            assert [tuple(r) for r in row.runs] == [(0, 30_000, 1)] and row.collapsed_text == "ab"


def test_the_longest_run_is_reported_and_the_first_of_equals(spark):
    docs = spark.createDataFrame([(1, "x " * 7 + "y " * 7 + "a b a b a b"), (2, "no run here"), (None, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert rows[1][1:6] == (2, 0, 7, 1, 7000)
    assert rows[2][1:6] == rows[None][1:6] == (0, None, None, None, None)
    assert rows[None].runs_sha256 == rows[None].collapsed_sha256 == rows[2].runs_sha256
    assert run_report(docs.where("false")).count() == 0
