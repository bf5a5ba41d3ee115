import numpy as np
import pyarrow as pa

from tessera.llm.vector_search import QUERY_ROWS, answer_in_order, nearest


def test_finds_nearly_all_true_neighbours_and_orders_ties(spark):
    numbers = np.random.default_rng(0)
    vectors = numbers.normal(size=(1500, 16)) * numbers.uniform(0.5, 2, (1500, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=10, shard_rows=600).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        true = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        hits += len(set(true) & {i for i, _ in found[query]})
        assert np.allclose([s for _, s in found[query]], [scores[i] for i, _ in found[query]])
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.95 * 10 * len(found)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.5)]
    assert nearest(table.where("false"), table).count() == 0


def test_vectors_of_another_length_take_no_part(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [9.0]), (3, [9.0, 9.0, 9.0]), (4, [])],
                                  "vec_id long, embedding array<double>")
    assert sorted((r.query_id, r.vec_id) for r in nearest(table, table).collect()) == [(0, 1), (1, 0)]


def test_a_task_with_several_graphs_merges_their_answers():
    numbers = np.random.default_rng(3)
    vectors = numbers.normal(size=(90, 4))

    def rows(ids, shard, asked):
        return pa.RecordBatch.from_pydict({"vec_id": ids, "embedding": vectors[ids].tolist(), "task": np.zeros(len(ids), int),
                                           "shard": np.full(len(ids), shard), "asked": np.full(len(ids), asked)})

    # the second shard arrives in two batches
    parts = [(np.arange(40), 0), (np.arange(40, 60), 5), (np.arange(60, 90), 5)]
    answers = list(answer_in_order((rows(*p) for p in [*((i, s, False) for i, s in parts), (np.arange(10), 0, True)]), k=5))
    found = [r for a in answers for r in zip(a["query_id"].to_pylist(), a["vec_id"].to_pylist())]
    true = [(q, i) for q in range(10) for i in [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:5]]
    assert found == true


def test_a_shard_answers_its_queries_block_by_block():
    def rows(n, shard, asked):
        return pa.RecordBatch.from_pydict({"vec_id": np.arange(n), "embedding": np.random.default_rng(n).normal(size=(n, 4)).tolist(),
                                           "task": np.full(n, shard), "shard": np.full(n, shard), "asked": np.full(n, asked)})

    read = []
    batches = [rows(50, 0, False), rows(QUERY_ROWS + 5, 0, True), rows(7, 0, True), rows(30, 1, False), rows(9, 1, True)]
    answers = answer_in_order((read.append(b) or b for b in batches), k=3)
    sizes = [len(set(next(answers)["query_id"].to_pylist()))]
    assert len(read) == 2
    assert sizes + [len(set(a["query_id"].to_pylist())) for a in answers] == [QUERY_ROWS, 5, 7, 9]
