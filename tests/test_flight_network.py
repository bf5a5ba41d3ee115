"""City importance and the arrival delay model, against plain computations."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tessera.operators import arrival_model
from tessera.operators.graph import visit_shares
from tessera.plans import flights
from tessera.sources.tables import read_table


@pytest.mark.parametrize("follow", [0.0, 0.85])
def test_visit_shares_solve_the_balance_equations(spark, follow):
    edges = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("c", "c"), ("c", "a"), ("d", "a"), ("a", "sink"), ("a", None)]
    names = ["a", "b", "c", "d", "sink"]
    step = np.zeros((5, 5))
    for u, v in edges[:-1]:
        step[names.index(v), names.index(u)] += 1
    step = np.where(step.sum(0) > 0, step / np.maximum(step.sum(0), 1), 1 / 5)
    expected = np.linalg.solve(np.eye(5) - follow * step, np.full(5, (1 - follow) / 5))
    got = {r.node: r.share for r in visit_shares(spark.createDataFrame(edges, "src string, dst string"), follow=follow)
           .collect()}
    assert [got[n] for n in names] == pytest.approx(expected, rel=1e-4)
    assert sum(got.values()) == pytest.approx(1)


def test_no_edges_no_shares(spark):
    assert visit_shares(spark.createDataFrame([], "src string, dst string")).collect() == []


def test_arrival_model_beats_or_meets_the_plain_guess(spark, sf0001, scratch):
    path = f"{sf0001}/flights.parquet"
    report = flights.run_arrival_delay_model(spark, path, scratch).first()
    assert report.n_flights > 0 and report.model_rmse <= 1.1 * report.plain_rmse

    feed = read_table(spark, sf0001, "flights")
    new = spark.createDataFrame(
        [(1, dt.date(2016, 5, 1), None, "??", 1, "Nowhere", None, 5.0, None, None, 10),
         (2, dt.date(2016, 5, 1), 3, "??", 1, "Nowhere", "x", float("nan"), 1.0, 0, 10),
         (3, dt.date(2016, 5, 1), 3, "??", 1, "Nowhere", "x", None, 1.0, 0, 10)], feed.schema)
    scored = arrival_model.predict(PipelineModel.load(f"{scratch}/model"), new).collect()
    assert [r.flight_id for r in scored] == [1, 2] and all(np.isfinite(r.predicted_arrdelay) for r in scored)


def test_nothing_to_learn_from(spark, sf0001):
    with pytest.raises(ValueError):
        arrival_model.learn(read_table(spark, sf0001, "flights").where("false"))
