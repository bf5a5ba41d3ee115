"""The corpus pipeline stage by stage and as a whole, on texts, an address and copies made up for the tests."""

import os

import numpy as np

import corpus_pipeline
from tessera.llm import bpe


def test_stages_take_effect_and_keep_the_columns(spark, scratch):
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(np.random.default_rng(i).choice(words, 150)) for i in range(40)]
    texts[10] = texts[3]
    texts[11] = texts[4].replace(texts[4].split()[75], "changed", 1)
    texts[12] += " write to jo@ex.org today"
    texts += [None, "", "too short", "again and again " * 60]
    rows = [(i, t, "en", None if i == 20 else f"s{i % 2}", None if t is None else len(t), "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.write.parquet(f"{scratch}/documents.parquet")

    good = corpus_pipeline.drop_low_quality(spark, docs, scratch)
    assert sorted(r.doc_id for r in good.collect()) == list(range(40))
    single = corpus_pipeline.drop_near_duplicates(spark, good, scratch)
    assert sorted(r.doc_id for r in single.collect()) == [i for i in range(40) if i not in (10, 11)]
    clean = corpus_pipeline.replace_personal_data(spark, single, scratch)
    found = {r.doc_id: r for r in clean.collect()}
    assert found[12].text == texts[12].replace("jo@ex.org", "[EMAIL]") and found[12].n_chars == len(found[12].text)
    assert all(found[i].text == texts[i] for i in found if i != 12)
    mixed = corpus_pipeline.mix_sources(spark, clean, scratch)
    assert good.columns == single.columns == clean.columns == mixed.columns == docs.columns

    encoding = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert tokens and {r.doc_id for r in tokens} <= set(found)
    assert all(r.ids == encoding.encode_ordinary(found[r.doc_id].text) for r in tokens)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
