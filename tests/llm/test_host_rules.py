import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.host_rules import host_rates, judge_hosts, measure


def test_measures_equal_plain_loops(spark):
    rng = np.random.default_rng(4)
    texts = [None, "", "\n \n", "a a a a a\n\na a", "#$% *&|<> é漢😀", *(
        "".join(rng.choice(["a", "b", "cc", "#", "<x>", " ", " ", "  ", "\n", "\t", "\x0b"], 300)) for _ in range(30))]
    rows = {r.doc_id: r for r in measure(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({k + d for k, w in enumerate(windows) if w in often for d in range(3)})
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert rows[i].base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))


@pytest.fixture(scope="module")
def hosts(spark):
    """4,000 hosts of one to three documents that fail by chance, one in ten; and one host that fails nearly always."""
    rng = np.random.default_rng(9)
    rows = [(f"h{h}", bool(rng.random() < 0.1)) for h in range(4000) for _ in range(rng.integers(1, 4))]
    return spark.createDataFrame(rows + [("bad", i % 10 > 0) for i in range(60)] + [(None, False)], "source string, base_failed boolean")


def test_hosts_that_fail_by_chance_are_kept_and_a_bad_one_is_not(hosts):
    rejected = {r.source for r in judge_hosts(hosts).where("not base_failed and not kept").select("source").distinct().collect()}
    assert rejected == {"bad"}
    assert judge_hosts(hosts.where("source is null")).where("kept").count() == 1


def test_hosts_that_really_differ_are_hardly_shrunk(spark):
    rows = [(f"h{h}", i < 20 * (h % 2) + 5) for h in range(40) for i in range(30)]
    rates = {r.source: r.failure_rate for r in host_rates(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert rates["h0"] == pytest.approx(5 / 30, abs=0.03) and rates["h1"] == pytest.approx(25 / 30, abs=0.03)
