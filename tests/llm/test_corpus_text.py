"""Corpus operators against plain implementations, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import bpe, host_rules, language, main_text, mixing, near_duplicates, repeated_spans, token_table

WORDS = [f"w{i}" for i in range(400)]


def some_words(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    shared = some_words(1, 60)
    base = some_words(2, 200)
    texts = [None, "", " \n\t ", "one", "one", f"{some_words(3, 40)} {shared} {some_words(4, 30)}",
             f"{some_words(5, 10)}\n{shared}  {some_words(6, 10)}", base, base.replace(base.split()[100], "changed", 1),
             base, "x" * 30_000, "é ü 漢字 's 12.5\x1c a  b\n\n", "a b c " * 40, some_words(7, 3000)]
    rows = [(i, t, "en", f"s{i % 3}" if i != 4 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


def test_repeated_spans(docs):
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    first = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for row in repeated_spans.remove_repeats(docs).collect():
        words, gone = texts[row.doc_id], set()
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < row.doc_id:
                gone |= set(range(k, k + 13))
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_near_duplicates(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert found[7] == found[8] == found[9] == (7, 1) and found[3] == found[4] == (3, 0)
    assert all(found[i] == (i, 0) for i in (0, 1, 2, 5, 6, 10, 11, 12, 13))
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7, 10, 11, 12, 13] and kept.columns == docs.columns


def test_measures(docs):
    rows = {r.doc_id: r for r in host_rules.measure(docs).collect()}
    assert rows[12].n_words == 120 and rows[12].n_repeat_words == 120 and rows[12].base_failed
    assert rows[0].n_words == 0 and rows[10].word_chars == 30_000 and not rows[13].base_failed


def test_encodings_equal_the_libraries(docs):
    folder = os.environ["TOKENIZER_DIR"]
    encoding = bpe.load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in bpe.encode_and_decode(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id]) and bytes(row.decoded) == texts[row.doc_id].encode()
    for text in texts.values():
        assert bpe.encode(encoding, text, leaf_chars=7) == encoding.encode_ordinary(text)
    for row in token_table.encode_documents(docs, os.path.join(folder, "byte_bpe_50k.json"), 2).collect():
        assert row.ids == encoding.encode_ordinary(texts[row.doc_id]) + [2]


def test_mixture_follows_the_weights_and_repeats(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 10 = 0, 'small', 'large') as source", "'x' as copy")
    rates = mixing.source_rates(docs, {"small": 3, "large": 1})
    draw = lambda: Counter(r.source for r in mixing.replicate(docs, rates).select("source").collect())
    counts = draw()
    assert abs(counts["small"] - 15_000) < 600 and abs(counts["large"] - 5_000) < 350 and draw() == counts


def test_held_out_language(sf001, spark):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"), rows_per_language=50)
    found = language.identify(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}


def test_main_text(sf0001, spark):
    trees = main_text.train(spark.read.parquet(f"{sf0001}/pages.parquet"), iterations=6)
    body = "<p>Prose that goes on for a while, &amp; ends.</p><p>A\n <b>bo</b>ld <br>word.</p>" * 3
    pages = [None, "", f"<nav><a href='/'>Home</a></nav><article>{body}</article><div class=comments><p>Nice.</p></div>"]
    rows = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    texts = [r.text for r in main_text.extract_main_text(rows, trees).orderBy("page_id").collect()]
    assert texts == ["", "", " ".join(["Prose that goes on for a while, & ends. A bold word."] * 3)]


def test_empty_tables(docs):
    none = docs.where("false")
    assert repeated_spans.remove_repeats(none).count() == near_duplicates.keep_one_of_each(none).count() == 0
    assert host_rules.keep_good(none).count() == mixing.replicate(none, mixing.source_rates(none)).count() == 0
    assert language.identify(none, language.train(none)).count() == 0


def test_token_pieces_are_remembered_once_and_encoded_like_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_table.PieceEncoder(path)
    # made up for the test: one word before many signs, and signs where pieces are hard to cut
    encoder.encode(" ".join("word" + sign for sign in ("", "#", "$$$", "%%%", "&&&", ".", "!?", ")")))
    assert sum("word" in piece for piece in encoder) == 2
    rng = random.Random(3)
    parts = ["word", "Été", "don't", "'s", "#'s", "_", "__a", "12", "x9", "\u03b1", "\u00b2", " ", "  ", "\n", "\t", "\r\n", "\u00a0",
             "%%", "$", "-", "e\u0301", "<|endoftext|>", "\u4e2d", "\u00d7", ".", "(a)"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(encoder.encode(text)).cast("i")) == expected, repr(text)


def test_token_pieces_in_use_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(token_table, "CACHED_PIECES", 8)
    encoder = token_table.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded, tokenize = [], encoder.tokenize
    encoder.tokenize = lambda letters: encoded.append(letters) or tokenize(letters)
    for i in range(26):
        encoder.encode(f"often {chr(97 + i)}")
        assert len(encoder) + len(encoder.older) <= 12
    assert encoded.count("often") == 1
