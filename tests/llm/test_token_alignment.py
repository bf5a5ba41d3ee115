import os
from collections import Counter

import numpy as np
import pytest

from tessera.llm.bpe import load_ranks
from tessera.llm.token_alignment import PairIndex, align_documents


def test_index_numbers_every_key_once_and_knows_no_others():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**60, 50_000))
    index = PairIndex(keys)
    assert sorted(index(keys).tolist()) == list(range(len(keys)))
    assert (index(np.setdiff1d(keys + 1, keys)) == -1).all()
    assert len(PairIndex(keys[:0]).keys) == 0 and PairIndex(keys[:1])(keys[:2]).tolist() == [0, -1]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, files):
    """Aligns whole texts token by token and counts links in one dictionary."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    ranks = load_ranks(files[0].replace(".json", ".tiktoken"))  # the same ids, with their bytes
    rows, corpus = [], Counter()
    for text in texts:
        raw = (" " + text).encode() if text else b""
        ends = []
        for ids, spell in ((first.encode(" " + text, add_special_tokens=False).ids if text else [],
                            ranks.decode_single_token_bytes),
                           (second.encode(text) if text else [],
                            lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                            else second.id_to_piece(i).replace("▁", " ").encode())):
            tokens = [(i, spell(i)) for i in ids]
            at, places = 0, []
            for i, b in tokens:
                at += len(b)
                places.append((at, i))
            ends.append(places if b"".join(b for _, b in tokens) == raw else None)
        a, b = ends if None not in ends else ([], [])
        both = sorted({e for e, _ in a} & {e for e, _ in b})
        groups, low = [], 0
        for high in both:
            groups.append("|".join(",".join(str(i) for e, i in side if low < e <= high) for side in (a, b)))
            low = high
        links = [(dict(a)[e], dict(b)[e]) for e in both]
        corpus.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = {}
    for (_, b), n in corpus.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, len(links), len(links), sum(corpus[x] == best[x[1]] for x in links), sum(corpus[x] for x in links), groups)
            for n_a, n_b, links, groups in rows]


def test_alignment_equals_a_plain_one(spark, files):
    rng = np.random.default_rng(8)
    signs = [*"abcdeXYZ019.,;!?'-_<>|é漢ß", " ", " ", " ", "\n", "  ", "the ", "tion", " don't", "\t", "\r\n", "\xa0", "😀"]
    texts = [None, "", " ", "\n", "a", "a", "  two  blanks  \n\n end \n", "a▁b", "x\x1cy\x00z", "é é", "<|endoftext|></s><s> <unk>",
             "w" * 3000, " \t \r tab ;\r\n{\r\n", *("".join(rng.choice(signs, 60)) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, groups string").repartition(5)
    rows = {r.doc_id: tuple(r)[1:] for r in align_documents(docs, *files).collect()}
    for i, wanted in enumerate(plain_alignment(texts, files)):
        assert rows[i] == wanted, texts[i]
    assert sum(r[0] > 0 for r in rows.values()) > 300


def test_empty_table(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_documents(docs, *files).count() == 0
