"""The chunked "last value before" scan equals a plain per-key scan, whatever the chunk width."""

import random

import pytest

from tessera.operators.scan import last_value_before, next_order, with_chunks


@pytest.mark.parametrize("chunk_width", [1, 3, 17, 1 << 20])
def test_last_value_before_matches_brute_force(spark, chunk_width):
    rng = random.Random(chunk_width)
    rows = []
    for seq in range(1, 400):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 12)   # key 0 is a hot key
        value = rng.choice([None, None, "c", "d"])
        rows.append((key, seq, value))
    df = spark.createDataFrame(rows, "k int, seq long, v string")
    got = {(r.k, r.seq): r.before for r in last_value_before(df, "k", "seq", "v", "before", chunk_width).collect()}
    expected, last = {}, {}
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        expected[(k, seq)] = last.get(k)
        if v is not None:
            last[k] = v
    assert got == expected


@pytest.mark.parametrize("chunk_width", [1, 17, 1 << 20])
def test_next_order_matches_brute_force(spark, chunk_width):
    rng = random.Random(chunk_width)
    rows = [(0 if rng.random() < 0.4 else rng.randint(1, 12), seq) for seq in rng.sample(range(-300, 300), 200)]
    df = spark.createDataFrame(rows, "k int, seq long")
    later = {(k, seq): min((s for key, s in rows if key == k and s > seq), default=None) for k, seq in rows}
    assert {(r.k, r.seq): r.next for r in next_order(df, "k", "seq", "next", chunk_width).collect()} == later


def test_only_long_keys_are_cut(spark):
    df = spark.createDataFrame([("long", seq) for seq in range(20)] + [("short", 1), ("short", 19), (None, 3)], "k string, seq long")
    chunks = {(r.k, r["_chunk"]) for r in with_chunks(df, "k", "seq", 10).collect()}
    assert chunks == {("long", 0), ("long", 1), ("short", None), (None, None)}
