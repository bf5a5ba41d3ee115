"""Random request sequences: the per-book aggregate formulation equals a one-at-a-time fold."""

import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tessera.operators import catalog as ops
from tessera.schemas import BOOK_CHANGES, BOOK_COLUMNS, BOOK_VOTES, BOOKS
from test_catalog import fold

NAMES = ["title", "author", "publishedDate", "imageUrl", "description", "isbn", "Title"]

field = st.tuples(st.sampled_from(NAMES), st.one_of(st.none(), st.sampled_from(["", "x", "y", "z"])))
request = st.tuples(
    st.sampled_from(["insert", "patch", "replace", "upsert", "delete", "vote"]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=5)),
    st.lists(field, max_size=3),
    st.sampled_from(["5", " 4", "4.5", "", None, "five", "0"]),
)


def canon(rows):
    return sorted((tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in BOOK_COLUMNS)
                   for r in rows), key=repr)


@settings(max_examples=30, deadline=None, derandomize=True,
          phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start_ids=st.sets(st.integers(min_value=1, max_value=5), max_size=4),
       requests=st.lists(request, min_size=1, max_size=14))
def test_random_sequences_match_fold(spark, start_ids, requests):
    books = [dict({c: None for c in BOOK_COLUMNS}, id=i, title=f"t{i}", author="a", avg_rating=1.0)
             for i in sorted(start_ids)]
    changes, votes = [], []
    for seq, (op, book_id, fields, rating) in enumerate(requests, start=1):
        if op == "vote":
            if book_id is not None:
                votes.append({"seq": seq, "id": book_id, "rating": rating, "voted_at": None})
        else:
            target = None if op == "insert" else book_id
            changes.append({"seq": seq, "op": op, "id": target,
                            "fields": [{"name": n, "value": v} for n, v in fields],
                            "submitted_at": None, "submitted_by": "u"})
    expected, rejected = fold(books, changes, votes)
    b = spark.createDataFrame([tuple(r[c] for c in BOOK_COLUMNS) for r in books], BOOKS)
    c = spark.createDataFrame([tuple(r[f.name] for f in BOOK_CHANGES.fields) for r in changes], BOOK_CHANGES)
    v = spark.createDataFrame([tuple(r[f.name] for f in BOOK_VOTES.fields) for r in votes], BOOK_VOTES)
    assert canon([r.asDict() for r in ops.apply_requests(b, c, v).collect()]) == canon(expected.values())
    got_rejected = sorted((tuple(r) for r in ops.rejected_in_sequence(b, c, chunk_width=4).collect()), key=repr)
    assert got_rejected == sorted(rejected, key=repr)
