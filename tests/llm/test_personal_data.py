import re

from pyspark.sql import functions as F

from tessera.llm.personal_data import find_personal_data, protect, sanitise

# addresses, numbers and names in these texts are made up for the tests
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def expected(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                spans.append((kind, m.start(), m.end()))
    return spans


def test_spans_equal_the_plain_patterns(spark):
    texts = [None, "", "é a.b@c.de.f, x@y z@z.z@q.r", "a@b.c.@d.e @@f.g", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.3.255 1.2.3",
             "4111 1111 1111 1111 4111-1111-1111-1112 9", "+1 (017) 555-7713, +12 +49 30 1234567890123456", "😀 4111111111111111",
             "x" * 50_000, "9" * 50_000, "a." * 20_000 + "@b" + ".c" * 20_000]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s["end"]) for s in r.found] for r in rows} == \
        {i: expected(t) for i, t in enumerate(texts)}


def corpus(spark):
    told = [f"we met the quorblax {w} jo@ex.org near town" for w in ("old", "new", "red", "big")]
    plain = ["we met the baker near town"] + [f"we met the baker near town {i}" for i in range(8)] + ["a quorblax was seen"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate([*told, *plain, None])], "doc_id long, text string, found string")


def test_words_that_only_occur_beside_a_value_are_found_everywhere(spark):
    rows = {r.doc_id: [s.value for s in r.terms] for r in protect(corpus(spark)).collect()}
    assert rows[0] == rows[3] == ["quorblax"] and rows[13] == ["quorblax"]
    assert rows[4] == [] and rows[14] == []


def test_words_that_occur_once_are_left_alone_unless_asked_for(spark):
    plain = [f"we met the baker near town {i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(["we met quorblax jo@ex.org near town", *plain])), "doc_id long, text string")
    assert not any(r.terms for r in protect(docs).collect())
    rows = {r.doc_id: [s.value for s in r.terms] for r in protect(docs, unseen=1).collect()}
    assert rows.pop(0) == ["quorblax"] and not any(rows.values())


def test_case_and_signs_around_a_word_do_not_make_it_rare(spark):
    for n in (5, 200):  # the same rule in small and large tables
        texts = ["We met, (the baker) jo@ex.org near town!", "we MET Quorblax jo@ex.org near town", "(quorblax!) the baker jo@ex.org"]
        texts += ["we met the baker near town"] + [f"we met the baker near town {i}" for i in range(n)]
        rows = {r.doc_id: [s.value for s in r.terms] for r in
                protect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
        assert rows.pop(1) == ["Quorblax"] and rows.pop(2) == ["quorblax"] and not any(rows.values())


def test_words_of_any_form_and_place_in_the_text_are_found(spark):
    plain = [f"we met the baker near town {i}" for i in range(200)]
    named = [f"{first} we met the baker near town near the baker {value} we met {second} the baker near town {third}"
             for value, *names in (("jo@ex.org", "Jane", "Ann", "Mia"), ("al@ex.org", "Li", "O'Neil (Jean-Luc)", "हिन्दी"))
             for first, second, third in (names, names[::-1])]
    rows = [{s.value for s in r.terms} for r in protect(
        spark.createDataFrame(list(enumerate(named + plain)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert rows[:4] == [{"Jane", "Ann", "Mia"}] * 2 + [{"Li", "O'Neil", "Jean-Luc", "हिन्दी"}] * 2 and not any(rows[4:])


def test_copies_of_a_text_do_not_decide_what_discloses(spark):
    told = [f"an invoice {i} jo@ex.org" for i in range(3)]
    named = [f"an quorblax {i} al@ex.org" for i in range(4)]
    texts = [*told, *told[:1] * 50, *named, *["a quorblax was seen"] * 50, *(f"an invoice of {i}" for i in range(20))]
    rows = protect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {s.value for r in rows for s in r.terms} == {"quorblax"}
    assert sum(len(r.terms) for r in rows) == 54


def test_sanitised_text_keeps_the_rest_and_all_columns(spark):
    rows = {r.doc_id: r for r in sanitise(corpus(spark)).collect()}
    assert rows[0].text == "we met the [TERM] old [EMAIL] near town"
    assert rows[4].text == "we met the baker near town" and rows[4].found == "x"
    assert rows[14].text is None and len(rows) == 15


def test_empty_table(spark):
    assert sanitise(corpus(spark).where(F.lit(False))).count() == 0
